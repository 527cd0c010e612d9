-- uses: drift_scores
SELECT try_cast(batch AS DATE) AS batch_date, reference_rows, batch_rows, count(jsd_score)::INT AS columns_checked,
       coalesce(list(column_name ORDER BY column_no) FILTER (drifted), []) AS drifted_columns,
       bool_or(drifted) AS overall_drift, max(jsd_score) AS max_jsd
FROM drift_scores
WHERE kind = 'daily' AND column_no <= 9
GROUP BY batch, reference_rows, batch_rows
