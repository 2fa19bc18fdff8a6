-- The ledger after a pass's rejection records are merged into it.
-- uses: rejection_records
FROM model_score_rejections ANTI JOIN rejection_records USING (loan_id)
UNION ALL
SELECT r.*, if(e.loan_id IS NULL, TIMESTAMP '2025-01-01 00:00:00', e.created_at), TIMESTAMP '2025-01-01 00:00:00'
FROM rejection_records r LEFT JOIN model_score_rejections e ON e.loan_id = r.loan_id
