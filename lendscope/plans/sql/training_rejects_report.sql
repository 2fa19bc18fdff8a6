-- The loans that training leaves out.
-- uses: checked_rows
SELECT loan_id, customer_id, age_years, loan_to_income_ratio, missed_payment_percentage, is_secured, rejection_reasons
FROM checked_rows
WHERE origin = 'book' AND rejection_reasons IS NOT NULL
