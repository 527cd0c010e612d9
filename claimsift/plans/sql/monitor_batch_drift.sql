-- uses: drift_scores
SELECT try_cast(batch AS DATE) AS batch_date, column_name, col_type,
       jsd_score, psi_score, drifted, severity, psi_severity
FROM drift_scores
WHERE kind = 'daily' AND column_no <= 9
