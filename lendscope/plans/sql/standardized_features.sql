-- The numeric features of the valid loans, centered and scaled.
-- uses: feature_values, feature_scales
SELECT
    row_id AS loan_id,
    max(scaled) FILTER (feature = 'loan_amount') AS loan_amount,
    max(scaled) FILTER (feature = 'intrest_rate') AS intrest_rate,
    max(scaled) FILTER (feature = 'loan_terms_month') AS loan_terms_month,
    max(scaled) FILTER (feature = 'annual_income') AS annual_income,
    max(scaled) FILTER (feature = 'avg_days_late') AS avg_days_late,
    max(scaled) FILTER (feature = 'num_30_plus_late') AS num_30_plus_late,
    max(scaled) FILTER (feature = 'num_missed_payments') AS num_missed_payments,
    max(scaled) FILTER (feature = 'total_sheduled_payments') AS total_sheduled_payments,
    max(scaled) FILTER (feature = 'age_years') AS age_years,
    max(scaled) FILTER (feature = 'loan_to_income_ratio') AS loan_to_income_ratio,
    max(scaled) FILTER (feature = 'missed_payment_percentage') AS missed_payment_percentage,
    max(scaled) FILTER (feature = 'is_secured') AS is_secured
FROM (SELECT *, (number - center) / spread AS scaled FROM feature_values JOIN feature_scales USING (feature))
WHERE origin = 'book'
GROUP BY row_id
