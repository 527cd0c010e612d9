-- uses: drift_scores
SELECT try_cast(batch AS DATE) AS batch_date, column_name, n_categories, new_categories, jsd_score, psi_score
FROM drift_scores
WHERE kind = 'daily' AND column_no > 9
