-- uses: registry_versions, evaluate_model
SELECT entry_id, v.model_version, v.trained_at, notes, total_records, tier_3, false AS is_new
FROM registry_versions v JOIN model_registry USING (entry_id)
UNION ALL
SELECT (SELECT coalesce(max(entry_id), 0) + 1 FROM model_registry), 'v20260401_060000', TIMESTAMP '2026-04-01 06:00:00',
       'scheduled run', total_records, tier_3, true
FROM evaluate_model
