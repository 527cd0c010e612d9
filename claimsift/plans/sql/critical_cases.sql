-- uses: identified
SELECT record_id, run_date, row_number() OVER (PARTITION BY run_date ORDER BY record_id) AS case_no,
       'INVESTIGATE_IMMEDIATELY' AS priority, cluster_id, age, score_a, score_b, charge_z_score, charge_amount_usd,
       payment_amount_usd, rules_triggered, patient_id, appointment_id, department, diagnosis, visit_type,
       visit_reason, claim_status, payer_type, payer_name, is_emergency, visit_date, physician_id
FROM identified
WHERE tier = 3
