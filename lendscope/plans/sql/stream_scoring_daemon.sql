-- What a pass makes of each pending loan.
-- uses: pending_loans, score_portfolio, rejection_records
SELECT
    loan_id, p.customer_id, if(rejection_reasons IS NULL, 'scored', 'rejected') AS outcome,
    prob_default, risk_band, model_version, rejection_reasons,
    if(rejection_reasons IS NULL, NULL, 'score_loan_daemon') AS source_script
FROM pending_loans p LEFT JOIN score_portfolio USING (loan_id) LEFT JOIN rejection_records USING (loan_id)
