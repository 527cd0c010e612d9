-- uses: drift_scores
SELECT column_name, col_type, reference_rows, batch_rows, jsd_score, psi_score, drifted, severity
FROM drift_scores
WHERE kind = 'holdout' AND column_no <= 9
