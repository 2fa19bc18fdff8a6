-- The score table after one pass.
-- uses: score_portfolio
FROM model_score
UNION ALL
SELECT loan_id, customer_id, TIMESTAMP '2025-01-01 00:00:00', prob_default, risk_band, model_version
FROM score_portfolio ANTI JOIN model_score USING (loan_id)
