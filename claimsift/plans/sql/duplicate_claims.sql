-- uses: claim_rows
SELECT patient_id, appointment_id, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_versions,
       count(*) FILTER (copy_no = 1 AND claim_status = 'Paid') AS paid_versions,
       coalesce(sum(payment) FILTER (copy_no = 1), 0) AS total_payment,
       min(record_id) AS first_record_id, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, appointment_id, billed) AS copy_no FROM claim_rows)
GROUP BY patient_id, appointment_id
HAVING count(*) > 1
