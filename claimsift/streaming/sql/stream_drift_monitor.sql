-- uses: drift_scores
SELECT try_cast(batch AS DATE) AS window_start, column_name, batch_rows AS window_rows,
       jsd_score, psi_score, drifted, severity
FROM drift_scores
WHERE kind = 'weekly'
