-- The features of every loan with a borrower.
-- uses: checked_rows
SELECT
    loan_id, customer_id, date_of_birth,
    loan_amount, intrest_rate, loan_terms_month, annual_income,
    avg_days_late, num_30_plus_late, num_missed_payments, total_sheduled_payments,
    age_years, loan_to_income_ratio, missed_payment_percentage, is_secured,
    gender, marital_status, employment_status, city, state, loan_type, colletral_type, default_flag
FROM checked_rows
WHERE origin = 'book'
