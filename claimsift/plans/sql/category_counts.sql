-- uses: record_texts
SELECT column_name, value AS category, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM record_texts
WHERE allowed IS NOT NULL AND value IS NOT NULL
GROUP BY column_name, value
