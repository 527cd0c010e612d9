-- uses: parsed_extract, parsed_records
-- The failed checks of every row. Rows of the training export have no batch_date.
SELECT record_id, batch_date, list_sort(list_distinct([
    CASE WHEN batch_date IS NULL AND patient_id IS NOT NULL AND patient_no IS NULL THEN 'numeric_patient_id' END,
    CASE WHEN batch_date IS NULL AND physician_id IS NOT NULL AND physician_no IS NULL THEN 'numeric_physician_id' END,
    CASE WHEN batch_date IS NULL AND age IS NOT NULL AND age_years IS NULL THEN 'numeric_age' END,
    CASE WHEN batch_date IS NULL AND charge_amount_usd IS NOT NULL AND charge IS NULL
         THEN 'numeric_charge_amount_usd' END,
    CASE WHEN batch_date IS NULL AND payment_amount_usd IS NOT NULL AND payment IS NULL
         THEN 'numeric_payment_amount_usd' END,
    CASE WHEN gender NOT IN ('Male', 'Female') THEN 'category_gender' END,
    CASE WHEN visit_type NOT IN ('Inpatient', 'Outpatient') THEN 'category_visit_type' END,
    CASE WHEN is_emergency NOT IN ('Yes', 'No') THEN 'category_is_emergency' END,
    CASE WHEN payer_type NOT IN ('Government', 'Insurance', 'Self-pay') THEN 'category_payer_type' END,
    CASE WHEN claim_status NOT IN ('Submitted', 'Approved', 'Denied', 'Paid') THEN 'category_claim_status' END,
    CASE WHEN department NOT IN ('Cardiology', 'Orthopedics', 'Pediatrics', 'Neurology', 'Oncology')
         THEN 'category_department' END,
    CASE WHEN age_years NOT BETWEEN 0 AND 120 THEN 'age_range' END,
    CASE WHEN charge <= 0 THEN 'charge_positive' END,
    CASE WHEN payment < 0 THEN 'payment_non_negative' END,
    CASE WHEN payment > charge THEN 'payment_within_charge' END,
    CASE WHEN NOT regexp_full_match(appointment_id, 'A[0-9]{5}') THEN 'appointment_format' END,
    CASE WHEN visit_type = 'Inpatient' AND nullif(admission_date, '') IS NULL THEN 'admission_present' END,
    CASE WHEN visit_type = 'Inpatient' AND nullif(discharge_date, '') IS NULL THEN 'discharge_present' END,
    CASE WHEN discharge_day < admission_day THEN 'date_order' END
])) AS failed_checks
FROM (SELECT * FROM parsed_extract UNION ALL BY NAME SELECT * FROM parsed_records)
