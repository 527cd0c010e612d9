-- uses: claim_rows
SELECT patient_id, appointment_id, record_id, batch_date, claim_status,
       charge AS charge_amount_usd, payment AS payment_amount_usd,
       min(batch_date) OVER claim AS first_batch, count(*) OVER claim AS n_submissions
FROM claim_rows
WINDOW claim AS (PARTITION BY patient_id, appointment_id)
QUALIFY row_number() OVER (claim ORDER BY batch_date DESC, received_at DESC, record_id DESC) = 1
