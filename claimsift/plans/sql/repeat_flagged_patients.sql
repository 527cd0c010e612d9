-- uses: identified
SELECT patient_id, count(DISTINCT run_date) AS n_runs, min(run_date) AS first_run, max(run_date) AS last_run,
       count(*) AS n_rows, max(tier) AS max_tier, sum(charge_amount_usd) AS flagged_charge
FROM identified
WHERE tier >= 1 AND patient_id IS NOT NULL
GROUP BY patient_id
HAVING n_runs >= 2
