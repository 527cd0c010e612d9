-- The daily batches with their finite numbers and parsed dates.
WITH days AS (
    SELECT text, try_strptime(text, '%d-%m-%Y')::DATE AS value
    FROM (SELECT DISTINCT unnest([visit_date, admission_date, discharge_date]) AS text FROM billing_records)
    WHERE regexp_full_match(text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND text NOT LIKE '%-0000'
)
SELECT r.*, patient_id::DOUBLE AS patient_no, physician_id::DOUBLE AS physician_no, age::DOUBLE AS age_years,
       CASE WHEN isfinite(charge_amount_usd) THEN charge_amount_usd END AS charge,
       CASE WHEN isfinite(payment_amount_usd) THEN payment_amount_usd END AS payment,
       visit.value AS visit_day, admission.value AS admission_day, discharge.value AS discharge_day
FROM billing_records r
LEFT JOIN days visit ON visit.text = r.visit_date
LEFT JOIN days admission ON admission.text = r.admission_date
LEFT JOIN days discharge ON discharge.text = r.discharge_date
