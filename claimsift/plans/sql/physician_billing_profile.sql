WITH billed AS (
    SELECT physician_id, department, patient_id, charge_amount_usd AS charge,
           avg(charge_amount_usd) OVER (PARTITION BY department) AS usual,
           nullif(stddev_samp(charge_amount_usd) OVER (PARTITION BY department), 0) AS spread
    FROM billing_records
    WHERE physician_id IS NOT NULL AND department IS NOT NULL AND isfinite(charge_amount_usd) AND charge_amount_usd > 0
)
SELECT physician_id, department, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients,
       avg(charge) AS mean_charge, median(charge) AS median_charge, max(usual) AS department_mean,
       avg(charge) / max(usual) AS charge_ratio,
       coalesce(avg(charge) - max(usual) > 3 * max(spread) / sqrt(count(*)), false) AS abnormal
FROM billed
GROUP BY physician_id, department
