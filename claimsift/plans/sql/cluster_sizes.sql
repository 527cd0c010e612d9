-- uses: assign_clusters
SELECT cluster_id, training_rows, training_rows < 100 AS was_fallback, count(record_id) AS n_rows,
       count(record_id) / greatest(sum(count(record_id)) OVER (), 1) AS share, avg(distance) AS mean_distance,
       count(record_id) < 100 AS too_small_now
FROM model_clusters LEFT JOIN assign_clusters USING (cluster_id)
WHERE NOT is_global
GROUP BY cluster_id, training_rows
