-- uses: parsed_records
-- The daily rows that belong to a claim, with all their billing columns as one value.
SELECT *, struct_pack(
    gender, age, visit_date, department, physician_id, diagnosis, visit_type, visit_reason, is_emergency, insurance_id,
    payer_name, payer_type, claim_status, charge_amount_usd, payment_amount_usd, admission_date, discharge_date
) AS billed
FROM parsed_records
WHERE patient_id IS NOT NULL AND appointment_id IS NOT NULL
