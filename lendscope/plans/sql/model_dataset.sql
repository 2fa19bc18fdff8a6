-- One row per loan with a borrower. This joins first and groups afterwards, the other way about from the Spark plan.
SELECT
    l.loan_id, loan_name, l.customer_id, first_name || ' ' || last_name AS full_name,
    date_of_birth, gender, marital_status, employment_status, annual_income, city, state,
    loan_amount, intrest_rate, loan_terms_month, disdursment_date, loan_status, loan_type, colletral_type,
    coalesce(
        sign(sum(days_late)) * ((abs(sum(days_late)) * 20000 + count(days_late)) // (2 * count(days_late))) / 10000, 0
    )::DOUBLE AS avg_days_late,
    count(*) FILTER (days_late > 30) AS num_30_plus_late,
    count(*) FILTER (status = 'Missed') AS num_missed_payments,
    count(repayment_id) AS total_sheduled_payments,
    (loan_status IS NOT DISTINCT FROM 'Default')::INTEGER AS default_flag
FROM loan l JOIN customers USING (customer_id) LEFT JOIN repayments USING (loan_id)
GROUP BY ALL
