WITH rarest AS (SELECT map(list(column_name), list(freq)) AS fallback
                FROM (SELECT column_name, min(freq) AS freq FROM model_frequencies GROUP BY column_name))
SELECT record_id, age::DOUBLE AS age, payment_amount_usd, charge_amount_usd,
       (is_emergency = 'Yes')::INT AS is_emergency,
       (visit_type = 'Inpatient')::INT AS visit_type,
       (gender = 'Male')::INT AS gender,
       coalesce(departments.freq, (SELECT fallback['department'] FROM rarest)) AS department_freq,
       coalesce(diagnoses.freq, (SELECT fallback['diagnosis'] FROM rarest)) AS diagnosis_freq,
       coalesce(reasons.freq, (SELECT fallback['visit_reason'] FROM rarest)) AS visit_reason_freq,
       coalesce(claim_status = 'Approved', false)::INT AS claim_status_approved,
       coalesce(claim_status = 'Denied', false)::INT AS claim_status_denied,
       coalesce(claim_status = 'Paid', false)::INT AS claim_status_paid,
       coalesce(claim_status = 'Submitted', false)::INT AS claim_status_submitted
FROM billing_records r
LEFT JOIN model_frequencies departments ON departments.column_name = 'department' AND departments.category = department
LEFT JOIN model_frequencies diagnoses ON diagnoses.column_name = 'diagnosis' AND diagnoses.category = diagnosis
LEFT JOIN model_frequencies reasons ON reasons.column_name = 'visit_reason' AND reasons.category = visit_reason
WHERE r.age IS NOT NULL AND isfinite(charge_amount_usd) AND isfinite(payment_amount_usd)
  AND r.gender IN ('Male', 'Female') AND r.visit_type IN ('Inpatient', 'Outpatient') AND r.is_emergency IN ('Yes', 'No')
