-- uses: validate_rows
WITH checks AS (
    SELECT unnest([
        'numeric_patient_id', 'numeric_physician_id', 'numeric_age', 'numeric_charge_amount_usd',
        'numeric_payment_amount_usd', 'category_gender', 'category_visit_type', 'category_is_emergency',
        'category_payer_type', 'category_claim_status', 'category_department', 'age_range', 'charge_positive',
        'payment_non_negative', 'payment_within_charge', 'appointment_format', 'admission_present',
        'discharge_present', 'date_order'
    ]) AS check_name
)
SELECT check_name, count(record_id) AS n_bad, coalesce(min(record_id, 10), []) AS first_record_ids,
       count(record_id) = 0 AS passed
FROM checks LEFT JOIN (SELECT record_id, unnest(failed_checks) AS check_name FROM validate_rows) USING (check_name)
GROUP BY check_name
