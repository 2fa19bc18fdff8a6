-- Each dated score's repayment figures as of its date, and what has been entered since.
WITH entered AS (
    SELECT
        loan_id, days_late, status,
        created_at <= prediction_date AS known,
        CASE WHEN created_at <= prediction_date THEN days_late END AS late
    FROM model_score LEFT JOIN repayments USING (loan_id)
    WHERE prediction_date IS NOT NULL
)
SELECT
    loan_id,
    coalesce(sign(sum(late)) * ((abs(sum(late)) * 20000 + count(late)) // (2 * count(late))) / 10000, 0)::DOUBLE
        AS avg_days_late,
    count(*) FILTER (known AND days_late > 30) AS num_30_plus_late,
    count(*) FILTER (known AND status = 'Missed') AS num_missed_payments,
    count(*) FILTER (known) AS total_sheduled_payments,
    count(*) FILTER (NOT known) AS later_payments,
    count(*) FILTER (NOT known AND status = 'Missed') AS later_missed,
    count(*) FILTER (NOT known AND days_late > 30) AS later_30_plus_late
FROM entered
GROUP BY loan_id
