-- uses: monitor_batch_drift, drift_verdicts
SELECT * FROM drift_log
UNION
SELECT batch_date::TIMESTAMP, reference_rows, batch_rows, column_name, col_type, jsd_score, psi_score, severity,
       drifted, overall_drift
FROM monitor_batch_drift JOIN drift_verdicts USING (batch_date)
