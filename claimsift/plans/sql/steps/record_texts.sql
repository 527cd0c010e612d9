-- One row per daily row and text column, nulls included.
SELECT record_id, batch_date, column_name, value,
       CASE column_name
           WHEN 'gender' THEN ['Male', 'Female']
           WHEN 'visit_type' THEN ['Inpatient', 'Outpatient']
           WHEN 'is_emergency' THEN ['Yes', 'No']
           WHEN 'payer_type' THEN ['Government', 'Insurance', 'Self-pay']
           WHEN 'claim_status' THEN ['Submitted', 'Approved', 'Denied', 'Paid']
           WHEN 'department' THEN ['Cardiology', 'Orthopedics', 'Pediatrics', 'Neurology', 'Oncology']
       END AS allowed
FROM billing_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    gender, visit_type, is_emergency, payer_type, claim_status, department, diagnosis, visit_reason, payer_name
))
