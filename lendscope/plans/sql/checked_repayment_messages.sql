-- Each instalment message once, with the reason why it is refused.
WITH messages AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM repayment_feed
), screened AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN (body ->> 'due_date')
                <> coalesce(strftime(TRY_CAST(body ->> 'due_date' AS DATE), '%Y-%m-%d'), '-')
            OR (body ->> 'payment_date')
                <> coalesce(strftime(TRY_CAST(body ->> 'payment_date' AS DATE), '%Y-%m-%d'), '-')
            OR NOT regexp_full_match(body ->> 'emi_amount', '-?[0-9]{1,13}(\.[0-9]{1,2})?')
            OR NOT regexp_full_match(body ->> 'principle_component', '-?[0-9]{1,13}(\.[0-9]{1,2})?')
            OR NOT regexp_full_match(body ->> 'intrest_component', '-?[0-9]{1,13}(\.[0-9]{1,2})?')
            OR NOT regexp_full_match(body ->> 'days_late', '-?[0-9]+')
            OR (body ->> 'days_late') IS NOT NULL AND TRY_CAST(body ->> 'days_late' AS INTEGER) IS NULL
            OR (body ->> 'status') NOT IN ('Paid', 'Missed', 'Partial')
            OR (body ->> 'created_at')
                <> coalesce(strftime(TRY_CAST(body ->> 'created_at' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '-')
            THEN 'bad_value'
        WHEN repayment_id IS NULL OR loan_id IS NULL OR (body ->> 'due_date') IS NULL THEN 'missing_required'
        WHEN loan_id NOT IN (SELECT loan_id FROM loan) THEN 'unknown_parent'
    END AS fault
    FROM messages
)
SELECT *, coalesce(fault, CASE
    WHEN repayment_id IN (SELECT repayment_id FROM repayments)
        OR message_id > min(message_id) OVER (PARTITION BY repayment_id, fault) THEN 'duplicate_key'
END) AS reason
FROM screened
