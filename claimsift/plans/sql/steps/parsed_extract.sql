-- The training export with its numbers and dates parsed beside the text.
WITH texts AS (
    SELECT DISTINCT unnest([
        patient_id, physician_id, age, charge_amount_usd, payment_amount_usd, visit_date, admission_date, discharge_date
    ]) AS text
    FROM billing_extract
),
numbers AS (
    SELECT text, try_cast(trim(text) AS DOUBLE) AS value
    FROM texts
    WHERE regexp_full_match(text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(try_cast(trim(text) AS DOUBLE))
),
days AS (
    SELECT text, try_strptime(text, '%d-%m-%Y')::DATE AS value
    FROM texts
    WHERE regexp_full_match(text, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND text NOT LIKE '%-0000'
)
SELECT e.*, patient.value AS patient_no, physician.value AS physician_no, years.value AS age_years,
       charged.value AS charge, paid.value AS payment,
       visit.value AS visit_day, admission.value AS admission_day, discharge.value AS discharge_day
FROM billing_extract e
LEFT JOIN numbers patient ON patient.text = e.patient_id
LEFT JOIN numbers physician ON physician.text = e.physician_id
LEFT JOIN numbers years ON years.text = e.age
LEFT JOIN numbers charged ON charged.text = e.charge_amount_usd
LEFT JOIN numbers paid ON paid.text = e.payment_amount_usd
LEFT JOIN days visit ON visit.text = e.visit_date
LEFT JOIN days admission ON admission.text = e.admission_date
LEFT JOIN days discharge ON discharge.text = e.discharge_date
