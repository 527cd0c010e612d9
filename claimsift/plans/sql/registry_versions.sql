SELECT entry_id, row_number() OVER (ORDER BY entry_id) AS list_no, model_version, trained_at,
       entry_id = max(entry_id) OVER () AS is_latest,
       entry_id = min(entry_id) OVER (PARTITION BY model_version) AS found_by_version,
       CASE WHEN json_type(figures[1]) LIKE '%BIGINT' THEN try_cast(figures[1] AS BIGINT) END AS total_records,
       CASE WHEN json_type(figures[2]) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN figures[2]::DOUBLE END AS threshold_a,
       CASE WHEN json_type(figures[3]) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN figures[3]::DOUBLE END AS threshold_b,
       CASE WHEN json_type(figures[4]) LIKE '%BIGINT' THEN try_cast(figures[4] AS BIGINT) END AS tier_3
FROM (
    SELECT *, json_extract(if(json_valid(metrics), metrics, '{}'), [
        '$.total_records', '$.thresholds.threshold_A', '$.thresholds.threshold_B',
        '$.tier_distribution.tier_3_investigate.count'
    ]) AS figures
    FROM model_registry
)
