-- Each stored score with its loan and today's borrower.
-- uses: model_dataset
SELECT
    loan_id, d.customer_id, full_name, gender, marital_status, employment_status, annual_income, city, state,
    loan_amount, intrest_rate, loan_terms_month, loan_type, colletral_type,
    prob_default, risk_band, prediction_date, model_version
FROM model_score JOIN model_dataset d USING (loan_id)
