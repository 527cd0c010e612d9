-- uses: drift_scores
SELECT stratum AS department, column_name, reference_rows, batch_rows, jsd_score, psi_score, drifted, severity
FROM drift_scores
WHERE kind = 'department' AND column_no <= 9 AND column_name != 'department'
