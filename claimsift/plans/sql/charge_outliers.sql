WITH measured AS (
    SELECT record_id, department, charge_amount_usd,
           quantile_cont(charge_amount_usd, 0.25) OVER (PARTITION BY department) AS q1,
           quantile_cont(charge_amount_usd, 0.75) OVER (PARTITION BY department) AS q3,
           (charge_amount_usd - avg(charge_amount_usd) OVER ()) / nullif(stddev_samp(charge_amount_usd) OVER (), 0) AS z
    FROM billing_records
    WHERE isfinite(charge_amount_usd)
)
SELECT record_id, department, charge_amount_usd,
       round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence, z AS z_score,
       charge_amount_usd NOT BETWEEN lower_fence AND upper_fence AS iqr_outlier,
       coalesce(abs(z) > 3, false) AS z_outlier
FROM measured
WHERE iqr_outlier OR z_outlier
