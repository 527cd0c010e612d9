-- uses: track_scores
SELECT track, threshold, min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score,
       count(*) FILTER (score >= threshold) AS n_above, 100 * avg((score >= threshold)::INT) AS pct_above
FROM track_scores
GROUP BY track, threshold
