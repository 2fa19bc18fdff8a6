-- Each loan message once, with the reason why it is refused.
WITH messages AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM loan_feed
), screened AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN length(body ->> 'loan_name') > 100
            OR NOT regexp_full_match(body ->> 'loan_amount', '-?[0-9]{1,18}(\.[0-9]{1,2})?')
            OR NOT regexp_full_match(body ->> 'intrest_rate', '-?[0-9]{1,3}(\.[0-9]{1,2})?')
            OR NOT regexp_full_match(body ->> 'loan_terms_month', '-?[0-9]+')
            OR (body ->> 'loan_terms_month') IS NOT NULL AND TRY_CAST(body ->> 'loan_terms_month' AS INTEGER) IS NULL
            OR (body ->> 'disdursment_date')
                <> coalesce(strftime(TRY_CAST(body ->> 'disdursment_date' AS DATE), '%Y-%m-%d'), '-')
            OR (body ->> 'loan_status') NOT IN ('Active', 'Close', 'Default')
            OR (body ->> 'loan_type') NOT IN ('Home', 'Education', 'Business', 'Personal', 'Gold', 'Agriculture')
            OR length(body ->> 'colletral_type') > 150
            THEN 'bad_value'
        WHEN loan_id IS NULL THEN 'missing_required'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_parent'
    END AS fault
    FROM messages
)
SELECT *, coalesce(fault, CASE
    WHEN loan_id IN (SELECT loan_id FROM loan)
        OR message_id > min(message_id) OVER (PARTITION BY loan_id, fault) THEN 'duplicate_key'
END) AS reason
FROM screened
