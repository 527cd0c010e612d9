-- uses: record_texts
WITH modes AS (
    SELECT batch_date, column_name, first(value ORDER BY n DESC, value) AS commonest
    FROM (SELECT batch_date, column_name, value, count(*) AS n FROM record_texts WHERE value IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT record_id, batch_date,
       max(coalesce(value, commonest)) FILTER (column_name = 'diagnosis') AS diagnosis,
       max(coalesce(value, commonest)) FILTER (column_name = 'visit_reason') AS visit_reason,
       max(coalesce(value, commonest)) FILTER (column_name = 'payer_name') AS payer_name,
       (count(commonest) FILTER (value IS NULL))::INT AS n_filled
FROM record_texts LEFT JOIN modes USING (batch_date, column_name)
WHERE allowed IS NULL
GROUP BY record_id, batch_date
