SELECT column_name, count(*) AS n_rows, count(*) - count(value) AS n_null, count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT value) AS n_distinct,
       count(*) FILTER (
           regexp_full_match(value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
           AND isfinite(try_cast(trim(value) AS DOUBLE))
       ) AS n_numbers,
       count(try_strptime(value, '%d-%m-%Y')) FILTER (
           regexp_full_match(value, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND value NOT LIKE '%-0000'
       ) AS n_dates
FROM billing_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id))))
GROUP BY column_name
