-- uses: identified, rule_hits_by_tier
WITH means AS (
    SELECT run_date, tier, count(*) AS n,
           avg(charge_amount_usd) AS mean_charge, avg(payment_amount_usd) AS mean_payment,
           avg(score_a) AS mean_score_a, avg(score_b) AS mean_score_b
    FROM identified GROUP BY ALL
),
departments AS (
    SELECT run_date, tier, list(department ORDER BY n DESC, department)[:3] AS leading_departments
    FROM (SELECT run_date, tier, department, count(*) AS n FROM identified WHERE department IS NOT NULL GROUP BY ALL)
    GROUP BY run_date, tier
),
clusters AS (
    SELECT run_date, tier, list(struct_pack(cluster_id, n_rows) ORDER BY cluster_id) AS sizes
    FROM (SELECT run_date, tier, cluster_id, count(*) AS n_rows FROM identified GROUP BY ALL)
    GROUP BY run_date, tier
),
rules AS (
    SELECT run_date, tier, list(rule_label ORDER BY place) AS labels FROM rule_hits_by_tier GROUP BY run_date, tier
)
SELECT run_date, tier, coalesce(n, 0) AS n_rows, mean_charge, mean_payment, mean_score_a, mean_score_b,
       coalesce(leading_departments, []) AS top_departments, coalesce(labels, []) AS top_rules,
       coalesce(sizes, []) AS cluster_distribution
FROM (SELECT DISTINCT run_date, unnest([1, 2, 3]) AS tier FROM past_predictions)
LEFT JOIN means USING (run_date, tier)
LEFT JOIN departments USING (run_date, tier)
LEFT JOIN clusters USING (run_date, tier)
LEFT JOIN rules USING (run_date, tier)
