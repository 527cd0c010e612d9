-- uses: tiered
SELECT tier::INT AS tier, count(record_id) AS n_rows, 100 * count(record_id) / (SELECT count(*) FROM tiered) AS pct,
       avg(charge_amount_usd) AS mean_charge, avg(payment_amount_usd) AS mean_payment, avg(age) AS mean_age,
       avg(is_emergency) AS emergency_share, avg(score_a) AS mean_score_a, avg(score_b) AS mean_score_b
FROM range(4) tiers(tier) LEFT JOIN tiered USING (tier)
GROUP BY 1
