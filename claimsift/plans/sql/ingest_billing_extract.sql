-- uses: validate_rows
WITH valid AS (SELECT * FROM parsed_extract JOIN validate_rows USING (record_id) WHERE is_valid),
modes AS (
    SELECT column_name, first(value ORDER BY n DESC, value) AS value
    FROM (
        SELECT column_name, value, count(*) AS n
        FROM (UNPIVOT valid ON diagnosis, visit_reason, payer_name INTO NAME column_name VALUE value)
        GROUP BY ALL
    )
    GROUP BY column_name
)
SELECT record_id,
       CASE WHEN patient_no = floor(patient_no) THEN try_cast(trim(patient_id) AS BIGINT) END AS patient_id,
       gender, age_years AS age, visit_day AS visit_date, department,
       CASE WHEN physician_no = floor(physician_no) THEN try_cast(trim(physician_id) AS BIGINT) END AS physician_id,
       coalesce(diagnosis, (SELECT value FROM modes WHERE column_name = 'diagnosis')) AS diagnosis,
       visit_type,
       coalesce(visit_reason, (SELECT value FROM modes WHERE column_name = 'visit_reason')) AS visit_reason,
       appointment_id, is_emergency, coalesce(insurance_id, 'missing') AS insurance_id,
       coalesce(payer_name, (SELECT value FROM modes WHERE column_name = 'payer_name')) AS payer_name,
       payer_type, claim_status, charge AS charge_amount_usd, payment AS payment_amount_usd,
       admission_day AS admission_date, discharge_day AS discharge_date
FROM valid
