WITH cells AS (
    SELECT diagnosis, gender,
           CASE WHEN age >= 65 THEN 'senior' WHEN age >= 18 THEN 'adult' ELSE 'child' END AS age_band,
           count(*) AS n_rows, min(record_id) AS first_record_id
    FROM billing_records
    WHERE length(diagnosis) > 0 AND gender IN ('Male', 'Female') AND age BETWEEN 0 AND 120
    GROUP BY ALL
)
SELECT diagnosis, gender, age_band, n_rows,
       sum(n_rows) OVER (PARTITION BY diagnosis) * sum(n_rows) OVER (PARTITION BY gender, age_band)
           / sum(n_rows) OVER () AS expected_rows,
       n_rows / expected_rows AS lift, expected_rows > 5 * n_rows AS mismatch, first_record_id
FROM cells
