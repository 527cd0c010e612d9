-- uses: identified
SELECT payer_name, count(*) AS n_rows, count(*) FILTER (tier >= 2) AS high_priority_rows,
       count(*) FILTER (rule_2 = 1) AS rule_2_hits, count(*) FILTER (rule_3 = 1) AS rule_3_hits,
       count(*) FILTER (rule_4 = 1) AS rule_4_hits,
       sum(rule_3 * (charge_amount_usd - payment_amount_usd)) AS shortfall,
       sum(payment_amount_usd) FILTER (claim_status_paid = 1)
           / nullif(greatest(sum(charge_amount_usd) FILTER (claim_status_paid = 1), 0), 0) AS payment_ratio
FROM identified
GROUP BY payer_name
