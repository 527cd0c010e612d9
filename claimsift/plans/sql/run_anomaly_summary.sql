-- uses: tier_summaries
WITH runs AS (
    SELECT run_date, count(*) AS total_records,
           count(*) FILTER (tier = 3) AS tier_3, count(*) FILTER (tier = 2) AS tier_2,
           count(*) FILTER (tier = 1) AS tier_1, count(*) FILTER (tier = 0) AS tier_0,
           100 * avg((tier >= 1)::INT) AS anomaly_rate_pct, 100 * avg((tier >= 2)::INT) AS high_priority_pct,
           count(*) FILTER (flag_a = 1) AS track_a_fired, count(*) FILTER (flag_b = 1) AS track_b_fired,
           count(*) FILTER (flag_c = 1) AS track_c_fired,
           count(*) FILTER (rule_1 = 1) AS rule_1_hits, count(*) FILTER (rule_2 = 1) AS rule_2_hits,
           count(*) FILTER (rule_3 = 1) AS rule_3_hits, count(*) FILTER (rule_4 = 1) AS rule_4_hits
    FROM tiered
    GROUP BY run_date
)
SELECT runs.*, top_departments AS tier2_top_departments
FROM runs JOIN tier_summaries USING (run_date)
WHERE tier = 2
