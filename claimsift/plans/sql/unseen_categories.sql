-- uses: record_texts
SELECT batch_date, t.column_name, count(*) AS n_rows, count(*) - count(freq) AS unseen_rows,
       count(*) - count(value) AS null_rows, count(DISTINCT value) FILTER (freq IS NULL) AS unseen_values,
       (SELECT min(freq) FROM model_frequencies m WHERE m.column_name = t.column_name) AS fallback_freq
FROM record_texts t LEFT JOIN model_frequencies f ON f.column_name = t.column_name AND f.category = t.value
WHERE t.column_name IN ('department', 'diagnosis', 'visit_reason')
GROUP BY batch_date, t.column_name
