-- uses: parsed_records
SELECT column_name, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (
    SELECT unnest(['age', 'charge_amount_usd', 'payment_amount_usd']) AS column_name,
           unnest([age_years, charge, payment]) AS value
    FROM parsed_records
)
GROUP BY column_name
