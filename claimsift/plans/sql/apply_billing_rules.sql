SELECT record_id,
       CASE WHEN count(*) OVER peers = 1 THEN NULL
            WHEN count(DISTINCT charge_amount_usd) OVER peers = 1 THEN 0
            ELSE (charge_amount_usd - avg(charge_amount_usd) OVER peers) / stddev_samp(charge_amount_usd) OVER peers
       END AS charge_z_score,
       coalesce(charge_z_score > 3, false)::INT AS rule_1,
       (claim_status_paid = 1 AND payment_amount_usd = 0)::INT AS rule_2,
       coalesce(claim_status_paid = 1 AND payment_amount_usd / nullif(charge_amount_usd + 1e-6, 0) < 0.5, false)::INT
           AS rule_3,
       (claim_status_denied = 1 AND payment_amount_usd > 0)::INT AS rule_4,
       greatest(rule_1, rule_2, rule_3, rule_4) AS flag_c
FROM past_predictions
WINDOW peers AS (PARTITION BY run_date, cluster_id)
