-- uses: drift_values
-- Every drift comparison, summed over the full list of bins. A baseline is named by kind and stratum.
WITH sides AS (
    SELECT 'daily' AS kind, '' AS stratum, batch_date::TEXT AS batch, * FROM drift_values
    UNION ALL
    SELECT 'holdout', '', CASE WHEN is_held_out THEN 'last fifth' END, * FROM drift_values WHERE batch_date IS NULL
    UNION ALL
    SELECT 'department', department, CASE WHEN batch_date IS NOT NULL THEN 'all days' END, *
    FROM drift_values WHERE department IS NOT NULL
    UNION ALL
    SELECT 'weekly', '', (received_at::DATE - unnest(range(if(batch_date IS NULL, 1, 7)))::INT)::TEXT, *
    FROM drift_values WHERE column_no <= 9
),
edges AS (
    SELECT kind, stratum, column_name, count(*) AS reference_rows,
           quantile_cont(number, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS inner_edges
    FROM sides WHERE batch IS NULL GROUP BY ALL
),
counts AS (
    SELECT kind, stratum, batch, column_name, column_no, reference_rows, count(*) AS n,
           if(number IS NULL, category,
              len(list_filter(inner_edges, lambda edge: round(edge, 6) <= number))::TEXT) AS bin
    FROM sides JOIN edges USING (kind, stratum, column_name)
    GROUP BY kind, stratum, batch, column_name, column_no, reference_rows, bin
),
batches AS (
    SELECT kind, stratum, batch, column_name, column_no, reference_rows, sum(n)::BIGINT AS batch_rows
    FROM counts WHERE batch IS NOT NULL GROUP BY ALL
),
bins AS (
    SELECT kind, stratum, batch, column_name, bin, sum(before)::DOUBLE AS before, sum(now)::DOUBLE AS now
    FROM (
        SELECT kind, stratum, batch, column_name, bin, 0 AS before, n AS now FROM counts WHERE batch IS NOT NULL
        UNION ALL
        SELECT kind, stratum, b.batch, column_name, bin, n, 0
        FROM batches b JOIN counts c USING (kind, stratum, column_name) WHERE c.batch IS NULL
        UNION ALL
        SELECT kind, stratum, batch, column_name, unnest(range(10))::TEXT, 0, 0 FROM batches WHERE column_no <= 3
    )
    WHERE bin IS NOT NULL
    GROUP BY kind, stratum, batch, column_name, bin
),
shares AS (
    SELECT *, (before + 1e-10) / (nullif(sum(before) OVER w, 0) + 1e-10 * count(bin) OVER w) AS p,
           (now + 1e-10) / (nullif(sum(now) OVER w, 0) + 1e-10 * count(bin) OVER w) AS q,
           if(column_no <= 3, q, (now / nullif(sum(now) OVER w, 0) + 1e-10) / (1 + 1e-10 * count(bin) OVER w)) AS psi_q
    FROM batches LEFT JOIN bins USING (kind, stratum, batch, column_name)
    WINDOW w AS (PARTITION BY kind, stratum, batch, column_name)
),
sums AS (
    SELECT kind, stratum, batch, column_name, column_no, reference_rows, batch_rows,
           count(bin) AS n_categories, count(bin) FILTER (before = 0) AS new_categories,
           sqrt(abs(sum(p * log2(2 * p / (p + q)) + q * log2(2 * q / (p + q))) / 2)) AS jsd,
           sum((psi_q - p) * ln(psi_q / p)) AS psi
    FROM shares GROUP BY ALL
)
SELECT *, if(column_no <= 3, 'numeric', 'categorical') AS col_type,
       round(jsd, 6) AS jsd_score, round(psi, 6) AS psi_score, coalesce(jsd >= 0.05, false) AS drifted,
       CASE WHEN jsd >= 0.1 THEN 'significant' WHEN jsd >= 0.05 THEN 'moderate' ELSE 'none' END AS severity,
       CASE WHEN psi >= 0.2 THEN 'significant' WHEN psi >= 0.1 THEN 'moderate' ELSE 'none' END AS psi_severity
FROM sums
