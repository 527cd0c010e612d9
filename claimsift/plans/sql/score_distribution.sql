-- uses: track_scores
WITH gaps AS (
    SELECT track, avg(score) FILTER (tier = 3) - avg(score) FILTER (tier = 0) AS score_gap
    FROM track_scores GROUP BY track
)
SELECT track, tier, count(*) AS n_rows, min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score,
       count(*) FILTER (score >= threshold) AS n_above, score_gap, if(score_gap > 0.05, 'GOOD', 'LOW') AS separation
FROM track_scores JOIN gaps USING (track)
GROUP BY track, tier, score_gap
