-- uses: ingest_billing_extract
WITH shares AS (
    SELECT *,
           nullif(count(department) OVER (PARTITION BY department), 0) / count(department) OVER () AS of_department,
           nullif(count(diagnosis) OVER (PARTITION BY diagnosis), 0) / count(diagnosis) OVER () AS of_diagnosis,
           nullif(count(visit_reason) OVER (PARTITION BY visit_reason), 0) / count(visit_reason) OVER () AS of_reason
    FROM ingest_billing_extract
    WHERE age IS NOT NULL AND charge_amount_usd IS NOT NULL AND payment_amount_usd IS NOT NULL
      AND gender IS NOT NULL AND visit_type IS NOT NULL AND is_emergency IS NOT NULL
)
SELECT record_id, age, payment_amount_usd, charge_amount_usd,
       (is_emergency = 'Yes')::INT AS is_emergency,
       (visit_type = 'Inpatient')::INT AS visit_type,
       (gender = 'Male')::INT AS gender,
       coalesce(of_department, min(of_department) OVER ()) AS department_freq,
       coalesce(of_diagnosis, min(of_diagnosis) OVER ()) AS diagnosis_freq,
       coalesce(of_reason, min(of_reason) OVER ()) AS visit_reason_freq,
       coalesce(claim_status = 'Approved', false)::INT AS claim_status_approved,
       coalesce(claim_status = 'Denied', false)::INT AS claim_status_denied,
       coalesce(claim_status = 'Paid', false)::INT AS claim_status_paid,
       coalesce(claim_status = 'Submitted', false)::INT AS claim_status_submitted
FROM shares
