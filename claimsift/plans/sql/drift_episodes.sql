WITH points AS (
    SELECT column_name, run_timestamp, bool_or(drifted) AS drifted, max(jsd_score) AS jsd FROM drift_log GROUP BY 1, 2
),
islands AS (
    SELECT *, max(run_timestamp) OVER (PARTITION BY column_name) AS last_point,
           row_number() OVER (PARTITION BY column_name ORDER BY run_timestamp)
               - row_number() OVER (PARTITION BY column_name, drifted ORDER BY run_timestamp) AS island
    FROM points
)
SELECT column_name, min(run_timestamp) AS started_at, max(run_timestamp) AS ended_at, count(*) AS n_points,
       max(jsd) AS max_jsd, max(run_timestamp) = max(last_point) AS ongoing
FROM islands
WHERE drifted
GROUP BY column_name, island
HAVING count(*) >= 3
