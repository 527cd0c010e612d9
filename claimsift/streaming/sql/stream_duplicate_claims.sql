-- uses: claim_rows
SELECT record_id, patient_id, appointment_id, first_value(record_id) OVER claim AS first_record_id,
       (epoch_us(received_at) - first_value(epoch_us(received_at)) OVER claim) // 1000000 AS seconds_after,
       billed IS NOT DISTINCT FROM first_value(billed) OVER claim AS identical
FROM claim_rows
WINDOW claim AS (PARTITION BY patient_id, appointment_id ORDER BY received_at, record_id)
QUALIFY row_number() OVER claim > 1
