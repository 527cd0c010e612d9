-- uses: tiered_records, drift_verdicts
SELECT tiered_records.*, overall_drift AS batch_drifted
FROM tiered_records JOIN drift_verdicts USING (batch_date)
