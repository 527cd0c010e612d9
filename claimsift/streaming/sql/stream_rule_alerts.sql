-- uses: parsed_records
SELECT date_trunc('hour', received_at) AS hour_start, department, count(*) AS n_rows,
       count(*) FILTER (unpaid) AS rule_2_hits, count(*) FILTER (underpaid) AS rule_3_hits,
       count(*) FILTER (paid_anyway) AS rule_4_hits,
       count(*) FILTER (unpaid OR underpaid OR paid_anyway) AS flagged_rows,
       coalesce(sum(charge) FILTER (unpaid OR underpaid OR paid_anyway), 0) AS flagged_charge
FROM (
    SELECT *, claim_status = 'Paid' AND payment = 0 AS unpaid,
           claim_status = 'Paid' AND payment / nullif(charge + 1e-6, 0) < 0.5 AS underpaid,
           claim_status = 'Denied' AND payment > 0 AS paid_anyway
    FROM parsed_records
)
GROUP BY hour_start, department
HAVING flagged_rows > 0
