-- uses: tiered_records
SELECT record_id, batch_date, cluster_id, score_a, score_b, flag_a, flag_b, flag_c, tier
FROM tiered_records
WHERE tier > 0
