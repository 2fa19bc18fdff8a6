-- The three reports after a pass, the borrower feed and a second pass.
-- after: model_score = score_pending_loans, customers = merge_customer_feed, model_score = score_pending_loans
-- uses: model_dataset, training_rejects_report, export_scored_loans
WITH rejected AS (
    SELECT loan_id, d.customer_id, annual_income, NULL::DECIMAL(6, 4) AS prob_default, rejection_reasons
    FROM training_rejects_report JOIN model_dataset d USING (loan_id)
)
SELECT 'training_rejections' AS report, * FROM rejected
UNION ALL SELECT 'latest_scoring_rejections', * FROM rejected ANTI JOIN model_score USING (loan_id)
UNION ALL SELECT 'scored_loans', loan_id, customer_id, annual_income, prob_default, NULL FROM export_scored_loans
