-- Every loan in the score table or the ledger after a complete pass; none is in both.
-- uses: score_pending_loans, rejection_ledger_upsert
SELECT loan_id, 1::BIGINT AS score_rows, 0::BIGINT AS ledger_rows, prob_default
FROM score_pending_loans
UNION ALL BY NAME
SELECT loan_id, 0 AS score_rows, 1 AS ledger_rows, rejection_reasons, created_at
FROM rejection_ledger_upsert ANTI JOIN score_pending_loans USING (loan_id)
