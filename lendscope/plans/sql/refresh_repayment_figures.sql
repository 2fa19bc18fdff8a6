-- The figures of the loans that gain instalments, rebuilt from scratch.
-- after: repayments = loaded_repayments
-- uses: model_dataset
SELECT loan_id, new_repayments, avg_days_late, num_30_plus_late, num_missed_payments, total_sheduled_payments
FROM model_dataset
JOIN (
    SELECT loan_id, count(*) AS new_repayments
    FROM repayments ANTI JOIN main.repayments stored USING (repayment_id)
    GROUP BY loan_id
) USING (loan_id)
