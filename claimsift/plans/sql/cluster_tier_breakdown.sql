-- uses: tiered
SELECT cluster_id, count(*) AS n_rows, count(*) FILTER (tier = 3) AS tier_3, count(*) FILTER (tier = 2) AS tier_2,
       count(*) FILTER (tier = 1) AS tier_1, count(*) FILTER (tier = 0) AS tier_0,
       100 * avg((tier >= 2)::INT) AS anomaly_rate_pct
FROM tiered
GROUP BY cluster_id
