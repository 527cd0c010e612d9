-- uses: feature_lists
SELECT record_id, nearest.cluster_id, nearest.distance
FROM (
    SELECT record_id, (
        SELECT min(struct_pack(distance := list_distance(features, centroid), cluster_id))
        FROM model_clusters
        WHERE NOT is_global
    ) AS nearest
    FROM feature_lists
)
