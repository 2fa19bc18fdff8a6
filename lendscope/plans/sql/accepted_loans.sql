-- The rows that the loan feed adds.
-- uses: checked_loan_messages
SELECT
    loan_id,
    body ->> 'loan_name' AS loan_name,
    customer_id,
    TRY_CAST(body ->> 'loan_amount' AS DECIMAL(20, 2)) AS loan_amount,
    TRY_CAST(body ->> 'intrest_rate' AS DECIMAL(5, 2)) AS intrest_rate,
    TRY_CAST(body ->> 'loan_terms_month' AS INTEGER) AS loan_terms_month,
    TRY_CAST(body ->> 'disdursment_date' AS DATE) AS disdursment_date,
    if(json_exists(body, 'loan_status'), body ->> 'loan_status', 'Active') AS loan_status,
    body ->> 'loan_type' AS loan_type,
    body ->> 'colletral_type' AS colletral_type
FROM checked_loan_messages
WHERE reason IS NULL
