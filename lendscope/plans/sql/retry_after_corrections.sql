-- The scores and ledger entries of the rejected loans after corrections and a second pass, ten seconds on.
-- uses: stream_retry_rejected
SELECT
    r.loan_id, outcome, prob_default, risk_band,
    if(outcome = 'scored', TIMESTAMP '2025-01-01 00:00:10', NULL) AS prediction_date,
    r.rejection_reasons,
    if(outcome = 'scored', NULL, if(e.loan_id IS NULL, TIMESTAMP '2025-01-01 00:00:00', e.created_at)) AS created_at,
    if(outcome = 'scored', NULL, TIMESTAMP '2025-01-01 00:00:10') AS updated_at
FROM stream_retry_rejected r LEFT JOIN model_score_rejections e ON e.loan_id = r.loan_id
