-- The rows that the repayment feed adds.
-- uses: checked_repayment_messages
SELECT
    repayment_id,
    loan_id,
    TRY_CAST(body ->> 'due_date' AS DATE) AS due_date,
    TRY_CAST(body ->> 'payment_date' AS DATE) AS payment_date,
    TRY_CAST(body ->> 'emi_amount' AS DECIMAL(15, 2)) AS emi_amount,
    TRY_CAST(body ->> 'principle_component' AS DECIMAL(15, 2)) AS principle_component,
    TRY_CAST(body ->> 'intrest_component' AS DECIMAL(15, 2)) AS intrest_component,
    if(json_exists(body, 'days_late'), TRY_CAST(body ->> 'days_late' AS INTEGER), 0) AS days_late,
    if(json_exists(body, 'status'), body ->> 'status', 'Missed') AS status,
    if(json_exists(body, 'created_at'), TRY_CAST(body ->> 'created_at' AS TIMESTAMP), TIMESTAMP '2025-01-01 00:00:00')
        AS created_at
FROM checked_repayment_messages
WHERE reason IS NULL
