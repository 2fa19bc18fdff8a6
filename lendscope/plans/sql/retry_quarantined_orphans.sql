-- What becomes of the messages that lacked a parent, once the feeds have been loaded children first.
-- uses: merge_customer_feed, ingest_loans, loaded_repayments, checked_loan_messages, checked_repayment_messages
WITH orphan_loans AS (
    SELECT *, customer_id IN (SELECT customer_id FROM merge_customer_feed) AS has_parent
    FROM checked_loan_messages WHERE reason = 'unknown_parent'
), retried_loans AS (
    SELECT *, CASE
        WHEN NOT has_parent THEN 'unknown_parent'
        WHEN loan_id IN (SELECT loan_id FROM ingest_loans)
            OR message_id > min(message_id) OVER (PARTITION BY loan_id, has_parent) THEN 'duplicate_key'
        ELSE 'loaded'
    END AS outcome
    FROM orphan_loans
), orphan_repayments AS (
    SELECT *, loan_id IN (
        SELECT loan_id FROM ingest_loans UNION SELECT loan_id FROM retried_loans WHERE outcome = 'loaded'
    ) AS has_parent
    FROM checked_repayment_messages WHERE reason = 'unknown_parent'
), retried_repayments AS (
    SELECT *, CASE
        WHEN NOT has_parent THEN 'unknown_parent'
        WHEN repayment_id IN (SELECT repayment_id FROM loaded_repayments)
            OR message_id > min(message_id) OVER (PARTITION BY repayment_id, has_parent) THEN 'duplicate_key'
        ELSE 'loaded'
    END AS outcome
    FROM orphan_repayments
)
SELECT * REPLACE (if(outcome = 'loaded', amount::DECIMAL(20, 2), NULL) AS amount, if(outcome = 'loaded', status, NULL) AS status)
FROM (
    SELECT 'loan_feed' AS feed, message_id, loan_id AS row_id, customer_id AS parent_id, outcome,
        body ->> 'loan_amount' AS amount, if(json_exists(body, 'loan_status'), body ->> 'loan_status', 'Active') AS status
    FROM retried_loans
    UNION ALL
    SELECT 'repayment_feed', message_id, repayment_id, loan_id, outcome,
        body ->> 'emi_amount', if(json_exists(body, 'status'), body ->> 'status', 'Missed')
    FROM retried_repayments
)
