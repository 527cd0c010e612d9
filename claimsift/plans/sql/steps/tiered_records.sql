-- uses: score_cluster_forests
WITH measured AS (
    SELECT *, CASE WHEN count(*) OVER peers = 1 THEN NULL
                   WHEN count(DISTINCT charge_amount_usd) OVER peers = 1 THEN 0
                   ELSE (charge_amount_usd - avg(charge_amount_usd) OVER peers)
                        / stddev_samp(charge_amount_usd) OVER peers
              END AS charge_z_score
    FROM score_cluster_forests JOIN billing_records USING (record_id)
    WINDOW peers AS (PARTITION BY batch_date, cluster_id)
)
SELECT record_id, batch_date, cluster_id, score_a, score_b, charge_z_score,
       coalesce(charge_z_score > 3, false)::INT AS rule_1,
       coalesce(claim_status = 'Paid' AND payment_amount_usd = 0, false)::INT AS rule_2,
       coalesce(claim_status = 'Paid' AND payment_amount_usd / nullif(charge_amount_usd + 1e-6, 0) < 0.5, false)::INT
           AS rule_3,
       coalesce(claim_status = 'Denied' AND payment_amount_usd > 0, false)::INT AS rule_4,
       (score_a >= flag_threshold)::INT AS flag_a, (score_b >= global_threshold)::INT AS flag_b,
       greatest(rule_1, rule_2, rule_3, rule_4) AS flag_c, flag_a + flag_b + flag_c AS tier
FROM measured
JOIN (SELECT *, max(flag_threshold) FILTER (is_global) OVER () AS global_threshold FROM model_clusters)
    USING (cluster_id)
