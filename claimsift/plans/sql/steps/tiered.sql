-- uses: apply_billing_rules
SELECT *, quantile_cont(score_a, 0.99) OVER () AS threshold_a, quantile_cont(score_b, 0.99) OVER () AS threshold_b,
       (score_a >= threshold_a)::INT AS flag_a, (score_b >= threshold_b)::INT AS flag_b,
       flag_a + flag_b + flag_c AS tier,
       list_where(
           ['charge_zscore_gt3', 'paid_claim_zero_payment',
            'paid_claim_low_payment_ratio', 'denied_claim_with_payment'],
           [rule_1 = 1, rule_2 = 1, rule_3 = 1, rule_4 = 1]
       ) AS rules_triggered,
       list_where([1, 2, 3, 4], [rule_1 = 1, rule_2 = 1, rule_3 = 1, rule_4 = 1]) AS rule_numbers
FROM past_predictions JOIN apply_billing_rules USING (record_id)
