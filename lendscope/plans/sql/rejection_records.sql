-- A ledger record for each pending loan that breaks a rule. Snapshots agree with Spark's once they are parsed.
-- uses: checked_rows
SELECT
    loan_id, customer_id, 'scoring_validation' AS rejection_stage, rejection_reasons,
    'score_loan_once' AS source_script,
    to_json(struct_pack(
        loan_id, loan_name, customer_id, full_name, date_of_birth, disdursment_date, loan_status,
        loan_amount, intrest_rate, loan_terms_month, annual_income,
        avg_days_late, num_30_plus_late, num_missed_payments, total_sheduled_payments,
        age_years, loan_to_income_ratio, missed_payment_percentage, is_secured,
        gender, marital_status, employment_status, city, state, loan_type, colletral_type,
        default_flag, rejection_reasons
    ))::VARCHAR AS snapshot_payload
FROM checked_rows ANTI JOIN model_score USING (loan_id)
WHERE origin = 'book' AND rejection_reasons IS NOT NULL
