-- uses: encode_batch_features
SELECT record_id, [
    age, payment_amount_usd, charge_amount_usd, is_emergency, visit_type, gender, department_freq, diagnosis_freq,
    visit_reason_freq, claim_status_approved, claim_status_denied, claim_status_paid, claim_status_submitted
]::DOUBLE[] AS features
FROM encode_batch_features
