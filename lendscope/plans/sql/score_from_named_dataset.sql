-- The export once all three feeds are applied and the pending loans are scored.
-- after: customers = merge_customer_feed, loan = ingest_loans, repayments = loaded_repayments, model_score = score_pending_loans
-- uses: export_scored_loans
FROM export_scored_loans
