-- Loans, borrowers and money per state, loan type and band.
-- uses: white_space, export_scored_loans
SELECT
    trim(state, (FROM white_space)) AS state,
    trim(loan_type, (FROM white_space)) AS loan_type,
    risk_band,
    count(*) AS loans,
    count(DISTINCT customer_id) AS borrowers,
    coalesce(sum(loan_amount), 0)::DECIMAL(30, 2) AS total_amount,
    coalesce(sum(loan_amount * prob_default), 0)::DECIMAL(37, 6) AS amount_at_risk
FROM export_scored_loans
GROUP BY 1, 2, 3
