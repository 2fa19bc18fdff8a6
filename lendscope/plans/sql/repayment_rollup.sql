-- The four repayment figures of every loan, zero without instalments.
-- uses: stream_repayment_rollup
SELECT
    loan_id,
    coalesce(avg_days_late, 0) AS avg_days_late,
    coalesce(num_30_plus_late, 0) AS num_30_plus_late,
    coalesce(num_missed_payments, 0) AS num_missed_payments,
    coalesce(total_sheduled_payments, 0) AS total_sheduled_payments
FROM loan LEFT JOIN stream_repayment_rollup USING (loan_id)
