-- Loan ids by where they appear.
SELECT
    loan_id IN (SELECT loan_id FROM loan) AS in_book,
    loan_id IN (SELECT loan_id FROM loan JOIN customers USING (customer_id)) AS has_borrower,
    loan_id IN (SELECT loan_id FROM model_score) AS has_score,
    loan_id IN (SELECT loan_id FROM model_score_rejections) AS in_ledger,
    count(*) AS loans,
    coalesce(sum(loan_amount), 0)::DECIMAL(30, 2) AS total_amount,
    min(loan_id) AS first_loan_id
FROM (
    SELECT loan_id FROM loan UNION SELECT loan_id FROM model_score UNION SELECT loan_id FROM model_score_rejections
) LEFT JOIN loan USING (loan_id)
GROUP BY 1, 2, 3, 4
