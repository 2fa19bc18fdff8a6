-- Each borrower message once, with the reason why it is refused.
WITH messages AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM customer_feed
), screened AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN length(body ->> 'first_name') > 100
            OR length(body ->> 'last_name') > 100
            OR (body ->> 'date_of_birth')
                <> coalesce(strftime(TRY_CAST(body ->> 'date_of_birth' AS DATE), '%Y-%m-%d'), '-')
            OR (body ->> 'gender') NOT IN ('Male', 'Female', 'Other')
            OR (body ->> 'marital_status') NOT IN ('Single', 'Married', 'Divorced', 'Widowed')
            OR (body ->> 'employment_status') NOT IN ('Employed', 'Business', 'Retired', 'Student', 'Unemployed')
            OR NOT regexp_full_match(body ->> 'annual_income', '-?[0-9]{1,8}(\.[0-9]{1,2})?')
            OR length(body ->> 'city') > 100
            OR length(body ->> 'state') > 100
            OR (body ->> 'account_created_at')
                <> coalesce(strftime(TRY_CAST(body ->> 'account_created_at' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '-')
            THEN 'bad_value'
        WHEN customer_id IS NULL THEN 'missing_required'
    END AS fault
    FROM messages
)
SELECT *, fault AS reason FROM screened
