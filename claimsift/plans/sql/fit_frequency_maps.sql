-- uses: record_texts
SELECT *, min(freq) OVER (PARTITION BY column_name) AS fallback_freq
FROM (
    SELECT column_name, value AS category, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS freq
    FROM record_texts
    WHERE column_name IN ('department', 'diagnosis', 'visit_reason') AND value IS NOT NULL
    GROUP BY column_name, value
)
