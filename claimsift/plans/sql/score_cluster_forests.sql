-- uses: assign_clusters
WITH RECURSIVE walk AS (
    SELECT record_id, node_id
    FROM (
        SELECT record_id, unnest([cluster_id, (SELECT cluster_id FROM model_clusters WHERE is_global)]) AS cluster_id
        FROM assign_clusters
    )
    JOIN model_nodes USING (cluster_id)
    WHERE node_depth = 0
    UNION ALL
    SELECT record_id, CASE WHEN features[feature_no + 1] <= split_value THEN left_id ELSE right_id END
    FROM walk JOIN model_nodes USING (node_id) JOIN feature_lists USING (record_id)
    WHERE NOT is_leaf
),
usual_lengths AS (
    SELECT n, CASE WHEN n <= 1 THEN 0 WHEN n = 2 THEN 1
                   ELSE 2 * (ln(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n END AS length
    FROM (SELECT n_samples AS n FROM model_nodes UNION SELECT sample_size FROM model_clusters)
),
scores AS (
    SELECT record_id, is_global, pow(2, -avg(node_depth + rest.length) / max(whole.length)) - max(score_offset) AS score
    FROM walk
    JOIN model_nodes USING (node_id)
    JOIN model_clusters USING (cluster_id)
    JOIN usual_lengths rest ON rest.n = n_samples
    JOIN usual_lengths whole ON whole.n = sample_size
    WHERE is_leaf
    GROUP BY record_id, is_global
)
SELECT record_id, cluster_id, coalesce(max(score) FILTER (NOT is_global), max(score)) AS score_a,
       max(score) FILTER (is_global) AS score_b, count(*) = 1 AS used_fallback
FROM assign_clusters JOIN scores USING (record_id)
GROUP BY record_id, cluster_id
