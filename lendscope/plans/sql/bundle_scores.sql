-- The score of each valid loan under each bundle that has terms.
-- uses: row_scores
SELECT bundle_id, loan_id, customer_id, prob, prob_default, risk_band, model_version
FROM row_scores JOIN loan ON origin = 'book' AND row_id = loan_id
