SELECT date_trunc('month', run_timestamp)::DATE AS month_start, column_name, count(*) AS n_checks,
       count(*) FILTER (drifted) AS drifted_checks,
       count(*) FILTER (psi_score >= 0.1 AND psi_score < 0.2) AS psi_moderate,
       count(*) FILTER (psi_score >= 0.2) AS psi_significant,
       avg(jsd_score) AS mean_jsd, max(jsd_score) AS max_jsd, min(run_timestamp) FILTER (drifted) AS first_drift_at
FROM (SELECT DISTINCT * FROM drift_log)
GROUP BY ALL
