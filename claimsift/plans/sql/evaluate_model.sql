-- uses: tiered
SELECT count(*) AS total_records, count(DISTINCT cluster_id) AS n_clusters,
       max(threshold_a) AS threshold_a, max(threshold_b) AS threshold_b,
       count(*) FILTER (tier = 3) AS tier_3, count(*) FILTER (tier = 2) AS tier_2,
       count(*) FILTER (tier = 1) AS tier_1, count(*) FILTER (tier = 0) AS tier_0,
       count(*) FILTER (flag_c = 1) AS flag_c_rows,
       100 * avg((flag_a = flag_b)::INT) AS agree_ab_pct,
       100 * avg((flag_a = flag_c)::INT) AS agree_ac_pct,
       100 * avg((flag_b = flag_c)::INT) AS agree_bc_pct,
       count(*) FILTER (tier = 3 AND rule_1 = 1) AS tier3_rule_1,
       count(*) FILTER (tier = 3 AND rule_2 = 1) AS tier3_rule_2,
       count(*) FILTER (tier = 3 AND rule_3 = 1) AS tier3_rule_3,
       count(*) FILTER (tier = 3 AND rule_4 = 1) AS tier3_rule_4
FROM tiered
