-- uses: tiered
SELECT record_id, run_date, flag_a, flag_b, flag_c, tier FROM tiered
