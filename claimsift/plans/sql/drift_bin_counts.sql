-- uses: fit_drift_baseline
WITH batches AS (
    SELECT batch_date, column_name, bin_edges, bin_counts, min(number) AS lowest, max(number) AS highest,
           histogram(len(list_filter(bin_edges[2:10], lambda edge: edge <= number)))
               FILTER (number IS NOT NULL) AS found
    FROM drift_values JOIN fit_drift_baseline USING (column_name)
    WHERE batch_date IS NOT NULL AND len(bin_edges) > 0
    GROUP BY batch_date, column_name, bin_edges, bin_counts
)
SELECT batch_date, column_name, bin_no::INT AS bin_no,
       if(bin_no = 0, least(bin_edges[1], lowest), bin_edges[bin_no + 1]) AS lower_edge,
       if(bin_no = 9, greatest(bin_edges[11], highest), bin_edges[bin_no + 2]) AS upper_edge,
       bin_counts[bin_no + 1] AS reference_count, coalesce(found[bin_no], 0)::BIGINT AS batch_count
FROM (SELECT *, unnest(range(10)) AS bin_no FROM batches)
