-- uses: identified
SELECT record_id, run_date, tier, cluster_id, score_a, score_b, charge_amount_usd, payment_amount_usd, has_identity,
       patient_id, appointment_id, department, diagnosis, visit_type, visit_reason, claim_status, payer_type,
       payer_name, is_emergency, visit_date, physician_id
FROM identified
