-- What becomes of each loan that the feed adds, when no loan has a score yet.
-- after: loan = accepted_loans
-- uses: score_portfolio, training_rejects_report
SELECT
    loan_id, loan.customer_id,
    CASE
        WHEN loan.customer_id IS NULL THEN 'no_borrower' WHEN rejection_reasons IS NULL THEN 'scored' ELSE 'rejected'
    END AS outcome,
    prob_default, risk_band, rejection_reasons
FROM loan LEFT JOIN score_portfolio USING (loan_id) LEFT JOIN training_rejects_report USING (loan_id)
