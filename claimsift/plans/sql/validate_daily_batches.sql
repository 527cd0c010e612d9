-- uses: checked_rows
SELECT *, len(failed_checks)::INT AS n_issues, len(failed_checks) = 0 AS passed
FROM (
    SELECT batch_date, count(*) AS n_rows, count(*) FILTER (len(failed_checks) > 0) AS invalid_rows,
           list_sort(list_distinct(flatten(list(failed_checks)))) AS failed_checks
    FROM checked_rows
    WHERE batch_date IS NOT NULL
    GROUP BY batch_date
)
