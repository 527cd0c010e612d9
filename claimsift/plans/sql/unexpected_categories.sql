-- uses: record_texts
SELECT column_name, value AS bad_value, count(*) AS n_rows,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM record_texts
WHERE NOT list_contains(allowed, value)
GROUP BY ALL
