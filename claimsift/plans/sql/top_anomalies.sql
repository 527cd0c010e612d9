-- uses: tiered
SELECT row_number() OVER (ORDER BY score_a DESC, record_id)::INT AS place,
       record_id, cluster_id, charge_amount_usd, payment_amount_usd, charge_z_score, score_a, score_b
FROM tiered
WHERE tier = 3
QUALIFY place <= 5
