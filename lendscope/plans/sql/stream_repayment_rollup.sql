-- The four repayment figures of every loan id that has instalments. The mean is rounded in whole numbers.
SELECT
    loan_id,
    coalesce(
        sign(sum(days_late)) * ((abs(sum(days_late)) * 20000 + count(days_late)) // (2 * count(days_late))) / 10000, 0
    )::DOUBLE AS avg_days_late,
    count(*) FILTER (days_late > 30) AS num_30_plus_late,
    count(*) FILTER (status = 'Missed') AS num_missed_payments,
    count(*) AS total_sheduled_payments
FROM repayments
GROUP BY loan_id
