-- What a pass makes of each pending loan once all three feeds are applied.
-- after: customers = merge_customer_feed, loan = ingest_loans, repayments = loaded_repayments
-- uses: stream_scoring_daemon
SELECT
    loan_id, customer_id, loan_id NOT IN (SELECT loan_id FROM main.loan) AS is_new,
    outcome, prob_default, risk_band, rejection_reasons
FROM stream_scoring_daemon
