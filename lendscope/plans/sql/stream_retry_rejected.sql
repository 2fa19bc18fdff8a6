-- What becomes of the rejected loans once all borrower corrections are merged.
-- after: loan = rejected_loans, customers = merge_customer_feed
-- uses: stream_scoring_daemon
SELECT loan_id, customer_id, outcome, prob_default, risk_band, rejection_reasons FROM stream_scoring_daemon
