-- One row per scorable row and feature, with a number or a category. Ordinals follow the order of the model input.
-- uses: checked_rows
WITH scorable AS (
    SELECT *, coalesce(extract_row_id, loan_id) AS row_id FROM checked_rows WHERE scoring_reasons IS NULL
)
SELECT
    origin, row_id, default_flag, unnest(range(12)) AS ordinal,
    unnest([
        'loan_amount', 'intrest_rate', 'loan_terms_month', 'annual_income',
        'avg_days_late', 'num_30_plus_late', 'num_missed_payments', 'total_sheduled_payments',
        'age_years', 'loan_to_income_ratio', 'missed_payment_percentage', 'is_secured'
    ]) AS feature,
    unnest([
        loan_amount, intrest_rate, loan_terms_month, annual_income,
        avg_days_late, num_30_plus_late, num_missed_payments, total_sheduled_payments,
        age_years, loan_to_income_ratio, missed_payment_percentage, is_secured
    ]) AS number
FROM scorable
UNION ALL BY NAME
SELECT
    origin, row_id, default_flag, unnest(range(12, 19)) AS ordinal,
    unnest(['gender', 'marital_status', 'employment_status', 'city', 'state', 'loan_type', 'colletral_type'])
        AS feature,
    unnest([gender, marital_status, employment_status, city, state, loan_type, colletral_type]) AS category
FROM scorable
