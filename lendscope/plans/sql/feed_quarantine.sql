-- The refused messages of all three feeds.
-- uses: checked_customer_messages, checked_loan_messages, checked_repayment_messages
FROM (
    SELECT 'customer_feed' AS feed, message_id, reason, payload FROM checked_customer_messages
    UNION ALL SELECT 'loan_feed', message_id, reason, payload FROM checked_loan_messages
    UNION ALL SELECT 'repayment_feed', message_id, reason, payload FROM checked_repayment_messages
)
WHERE reason IS NOT NULL
