-- uses: score_cluster_forests
SELECT record_id, score_b, CASE WHEN score_b > 0 THEN -1 ELSE 1 END AS label
FROM score_cluster_forests
