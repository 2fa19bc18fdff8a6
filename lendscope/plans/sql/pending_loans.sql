-- The loans with a borrower and without a score.
-- uses: model_dataset
SELECT loan_id, customer_id, loan_status, avg_days_late, num_30_plus_late, num_missed_payments, total_sheduled_payments
FROM model_dataset ANTI JOIN model_score USING (loan_id)
