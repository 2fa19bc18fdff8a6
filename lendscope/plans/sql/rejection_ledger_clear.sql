-- The ledger without the entries of pending loans that are now valid.
-- uses: training_input
FROM model_score_rejections
WHERE loan_id NOT IN (SELECT loan_id FROM training_input EXCEPT SELECT loan_id FROM model_score)
