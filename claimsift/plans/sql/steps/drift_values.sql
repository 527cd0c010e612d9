-- uses: parsed_extract, parsed_records
-- One row per billing row and watched column. Rows of the training export have no batch_date.
SELECT batch_date, received_at, department, is_held_out,
       unnest(['age', 'charge_amount_usd', 'payment_amount_usd', 'gender', 'visit_type', 'department', 'payer_type',
               'claim_status', 'is_emergency', 'diagnosis', 'visit_reason', 'payer_name']) AS column_name,
       unnest(range(1, 13)) AS column_no,
       unnest([age_years, charge, payment]) AS number,
       unnest([NULL, NULL, NULL, gender, visit_type, department, payer_type, claim_status, is_emergency, diagnosis,
               visit_reason, payer_name]) AS category
FROM (
    SELECT *, row_number() OVER (ORDER BY record_id) > count(*) OVER () * 4 // 5 AS is_held_out FROM parsed_extract
    UNION ALL BY NAME
    SELECT * FROM parsed_records
)
