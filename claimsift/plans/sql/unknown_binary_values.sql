-- uses: record_texts
SELECT batch_date, column_name, value AS bad_value, count(*) AS n_rows, min(record_id) AS first_record_id
FROM record_texts
WHERE len(allowed) = 2 AND (value IS NULL OR NOT list_contains(allowed, value))
GROUP BY ALL
