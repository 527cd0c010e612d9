-- uses: identified
SELECT department,
       row_number() OVER (PARTITION BY department ORDER BY high_priority_rows DESC, physician_id)::INT AS place,
       physician_id, n_rows, high_priority_rows, high_priority_charge
FROM (
    SELECT department, physician_id, count(*) AS n_rows, count(*) FILTER (tier >= 2) AS high_priority_rows,
           sum(charge_amount_usd) FILTER (tier >= 2) AS high_priority_charge
    FROM identified
    WHERE department IS NOT NULL AND physician_id IS NOT NULL
    GROUP BY ALL
)
WHERE high_priority_rows > 0
QUALIFY place <= 10
