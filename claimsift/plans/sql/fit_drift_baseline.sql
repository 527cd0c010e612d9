-- uses: drift_values
WITH gathered AS (
    SELECT column_name, if(column_no <= 3, 'numeric', 'categorical') AS col_type, count(*) AS reference_rows,
           count(number) + count(category) AS n_values,
           list_transform(quantile_cont(number, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]),
                          lambda edge: round(edge, 6)) AS edges,
           list(number) FILTER (number IS NOT NULL) AS numbers, histogram(category) AS texts
    FROM drift_values
    WHERE batch_date IS NULL AND column_no <= 9
    GROUP BY column_name, column_no
),
binned AS (
    SELECT *, list_transform(numbers, lambda n: len(list_filter(edges[2:10], lambda edge: edge <= n))) AS bins
    FROM gathered
)
SELECT column_name, col_type, reference_rows, n_values, coalesce(edges, []) AS bin_edges,
       coalesce(map_keys(texts), []) AS categories,
       CASE WHEN edges IS NULL THEN coalesce(map_values(texts)::BIGINT[], [])
            ELSE list_transform(range(10), lambda bin_no: len(list_filter(bins, lambda bin: bin = bin_no)))
       END AS bin_counts
FROM binned
