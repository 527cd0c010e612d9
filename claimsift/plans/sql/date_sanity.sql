-- uses: parsed_records
SELECT *, outpatient_with_admission + inpatient_without_admission + discharge_before_admission = 0 AS passed
FROM (
    SELECT batch_date, count(*) AS n_rows,
           count(admission_day) FILTER (visit_type = 'Outpatient') AS outpatient_with_admission,
           count(*) FILTER (visit_type = 'Inpatient' AND admission_day IS NULL) AS inpatient_without_admission,
           count(*) FILTER (discharge_day < admission_day) AS discharge_before_admission,
           count(visit_date) FILTER (visit_day IS NULL) + count(admission_date) FILTER (admission_day IS NULL)
               + count(discharge_date) FILTER (discharge_day IS NULL) AS unparsed_dates
    FROM parsed_records
    GROUP BY batch_date
)
