-- uses: apply_billing_rules
WITH settings AS (
    SELECT *, quantile_cont(score_a, [0.999, 0.995, 0.99, 0.98, 0.95, 0.9]) OVER () AS limits_a,
           quantile_cont(score_b, [0.999, 0.995, 0.99, 0.98, 0.95, 0.9]) OVER () AS limits_b
    FROM past_predictions JOIN apply_billing_rules USING (record_id)
),
swept AS (
    SELECT *, (score_a >= threshold_a)::INT + (score_b >= threshold_b)::INT + flag_c AS tier
    FROM (
        SELECT *, unnest([1, 5, 10, 20, 50, 100]) AS contamination_permille,
               unnest(limits_a) AS threshold_a, unnest(limits_b) AS threshold_b
        FROM settings
    )
)
SELECT contamination_permille, threshold_a, threshold_b,
       count(*) FILTER (tier = 3) AS tier_3, count(*) FILTER (tier = 2) AS tier_2,
       count(*) FILTER (tier = 1) AS tier_1, count(*) FILTER (tier = 0) AS tier_0,
       sum(if(tier >= 2, charge_amount_usd, 0)) AS high_priority_charge
FROM swept
GROUP BY ALL
