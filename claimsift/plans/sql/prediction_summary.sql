-- uses: apply_billing_rules
SELECT count(*) AS n_rows, count(DISTINCT cluster_id) AS n_clusters,
       min(score_a) AS min_score_a, max(score_a) AS max_score_a,
       min(score_b) AS min_score_b, max(score_b) AS max_score_b,
       count(*) FILTER (rule_1 = 1) AS rule_1_hits, count(*) FILTER (rule_2 = 1) AS rule_2_hits,
       count(*) FILTER (rule_3 = 1) AS rule_3_hits, count(*) FILTER (rule_4 = 1) AS rule_4_hits,
       count(*) FILTER (flag_c = 1) AS flag_c_rows
FROM past_predictions JOIN apply_billing_rules USING (record_id)
