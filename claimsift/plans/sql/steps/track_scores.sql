-- uses: tiered
SELECT 'A' AS track, tier, score_a AS score, threshold_a AS threshold FROM tiered
UNION ALL
SELECT 'B', tier, score_b, threshold_b FROM tiered
