-- uses: tiered
SELECT tiered.* EXCLUDE (is_emergency), known.record_id IS NOT NULL AS has_identity, known.* EXCLUDE (record_id)
FROM tiered LEFT JOIN (SELECT DISTINCT * FROM past_identities) known ON known.record_id = tiered.record_id
