-- uses: tiered
SELECT run_date, tier, rule_label, count(*) AS n_hits,
       row_number() OVER (PARTITION BY run_date, tier ORDER BY count(*) DESC, rule_no)::INT AS place
FROM (SELECT run_date, tier, unnest(rules_triggered) AS rule_label, unnest(rule_numbers) AS rule_no FROM tiered)
GROUP BY run_date, tier, rule_label, rule_no
