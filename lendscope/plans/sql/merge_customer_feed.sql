-- The borrower table after its feed is merged: the newest value of each field, laid over the stored row.
-- uses: checked_customer_messages
WITH members AS (
    SELECT customer_id, sent_at, message_id, unnest(json_keys(body)) AS name, body
    FROM checked_customer_messages WHERE reason IS NULL
), newest AS (
    SELECT customer_id, json_group_object(name, body -> name) AS body
    FROM (
        FROM members
        QUALIFY row_number() OVER (PARTITION BY customer_id, name ORDER BY sent_at DESC, message_id DESC) = 1
    )
    GROUP BY customer_id
)
SELECT
    customer_id,
    if(json_exists(body, 'first_name'), body ->> 'first_name', first_name) AS first_name,
    if(json_exists(body, 'last_name'), body ->> 'last_name', last_name) AS last_name,
    if(json_exists(body, 'date_of_birth'), TRY_CAST(body ->> 'date_of_birth' AS DATE),
        date_of_birth) AS date_of_birth,
    if(json_exists(body, 'gender'), body ->> 'gender', gender) AS gender,
    if(json_exists(body, 'marital_status'), body ->> 'marital_status',
        marital_status) AS marital_status,
    if(json_exists(body, 'employment_status'), body ->> 'employment_status',
        employment_status) AS employment_status,
    if(json_exists(body, 'annual_income'), TRY_CAST(body ->> 'annual_income' AS DECIMAL(10, 2)),
        annual_income) AS annual_income,
    if(json_exists(body, 'city'), body ->> 'city', city) AS city,
    if(json_exists(body, 'state'), body ->> 'state', state) AS state,
    if(json_exists(body, 'account_created_at'), TRY_CAST(body ->> 'account_created_at' AS TIMESTAMP),
        if(c.customer_id IS NULL, TIMESTAMP '2025-01-01 00:00:00', account_created_at)) AS account_created_at
FROM customers c FULL JOIN newest USING (customer_id)
