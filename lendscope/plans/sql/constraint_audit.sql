-- The offending rows of each of the 36 constraints.
FROM (VALUES
    ('customers', 'customer_id', 'unique', (SELECT count(*) FROM customers
        WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY 1 HAVING count(*) > 1))),
    ('loan', 'loan_id', 'unique', (SELECT count(*) FROM loan
        WHERE loan_id IN (SELECT loan_id FROM loan GROUP BY 1 HAVING count(*) > 1))),
    ('repayments', 'repayment_id', 'unique', (SELECT count(*) FROM repayments
        WHERE repayment_id IN (SELECT repayment_id FROM repayments GROUP BY 1 HAVING count(*) > 1))),
    ('model_score', 'loan_id', 'unique', (SELECT count(*) FROM model_score
        WHERE loan_id IN (SELECT loan_id FROM model_score GROUP BY 1 HAVING count(*) > 1))),
    ('model_score_rejections', 'loan_id', 'unique', (SELECT count(*) FROM model_score_rejections
        WHERE loan_id IN (SELECT loan_id FROM model_score_rejections GROUP BY 1 HAVING count(*) > 1))),
    ('customers', 'customer_id', 'not_null', (SELECT count(*) FROM customers
        WHERE customer_id IS NULL)),
    ('loan', 'loan_id', 'not_null', (SELECT count(*) FROM loan
        WHERE loan_id IS NULL)),
    ('repayments', 'repayment_id', 'not_null', (SELECT count(*) FROM repayments
        WHERE repayment_id IS NULL)),
    ('repayments', 'loan_id', 'not_null', (SELECT count(*) FROM repayments
        WHERE loan_id IS NULL)),
    ('repayments', 'due_date', 'not_null', (SELECT count(*) FROM repayments
        WHERE due_date IS NULL)),
    ('model_score', 'loan_id', 'not_null', (SELECT count(*) FROM model_score
        WHERE loan_id IS NULL)),
    ('model_score', 'customer_id', 'not_null', (SELECT count(*) FROM model_score
        WHERE customer_id IS NULL)),
    ('model_score_rejections', 'loan_id', 'not_null', (SELECT count(*) FROM model_score_rejections
        WHERE loan_id IS NULL)),
    ('model_score_rejections', 'rejection_stage', 'not_null', (SELECT count(*) FROM model_score_rejections
        WHERE rejection_stage IS NULL)),
    ('model_score_rejections', 'rejection_reasons', 'not_null', (SELECT count(*) FROM model_score_rejections
        WHERE rejection_reasons IS NULL)),
    ('model_score_rejections', 'source_script', 'not_null', (SELECT count(*) FROM model_score_rejections
        WHERE source_script IS NULL)),
    ('loan', 'customer_id', 'foreign_key', (SELECT count(*) FROM loan
        WHERE customer_id IN (SELECT customer_id FROM loan EXCEPT SELECT customer_id FROM customers))),
    ('model_score', 'customer_id', 'foreign_key', (SELECT count(*) FROM model_score
        WHERE customer_id IN (SELECT customer_id FROM model_score EXCEPT SELECT customer_id FROM customers))),
    ('repayments', 'loan_id', 'foreign_key', (SELECT count(*) FROM repayments
        WHERE loan_id IN (SELECT loan_id FROM repayments EXCEPT SELECT loan_id FROM loan))),
    ('model_score', 'loan_id', 'foreign_key', (SELECT count(*) FROM model_score
        WHERE loan_id IN (SELECT loan_id FROM model_score EXCEPT SELECT loan_id FROM loan))),
    ('customers', 'gender', 'allowed_values', (SELECT count(*) FROM customers
        WHERE gender NOT IN ('Male', 'Female', 'Other'))),
    ('customers', 'marital_status', 'allowed_values', (SELECT count(*) FROM customers
        WHERE marital_status NOT IN ('Single', 'Married', 'Divorced', 'Widowed'))),
    ('customers', 'employment_status', 'allowed_values', (SELECT count(*) FROM customers
        WHERE employment_status NOT IN ('Employed', 'Business', 'Retired', 'Student', 'Unemployed'))),
    ('loan', 'loan_status', 'allowed_values', (SELECT count(*) FROM loan
        WHERE loan_status NOT IN ('Active', 'Close', 'Default'))),
    ('loan', 'loan_type', 'allowed_values', (SELECT count(*) FROM loan
        WHERE loan_type NOT IN ('Home', 'Education', 'Business', 'Personal', 'Gold', 'Agriculture'))),
    ('repayments', 'status', 'allowed_values', (SELECT count(*) FROM repayments
        WHERE status NOT IN ('Paid', 'Missed', 'Partial'))),
    ('model_score', 'risk_band', 'allowed_values', (SELECT count(*) FROM model_score
        WHERE risk_band NOT IN ('Low', 'Medium', 'High', 'Very High'))),
    ('customers', 'first_name', 'max_length', (SELECT count(*) FROM customers
        WHERE length(first_name) > 100)),
    ('customers', 'last_name', 'max_length', (SELECT count(*) FROM customers
        WHERE length(last_name) > 100)),
    ('customers', 'city', 'max_length', (SELECT count(*) FROM customers
        WHERE length(city) > 100)),
    ('customers', 'state', 'max_length', (SELECT count(*) FROM customers
        WHERE length(state) > 100)),
    ('loan', 'loan_name', 'max_length', (SELECT count(*) FROM loan
        WHERE length(loan_name) > 100)),
    ('loan', 'colletral_type', 'max_length', (SELECT count(*) FROM loan
        WHERE length(colletral_type) > 150)),
    ('model_score', 'model_version', 'max_length', (SELECT count(*) FROM model_score
        WHERE length(model_version) > 100)),
    ('model_score_rejections', 'rejection_stage', 'max_length', (SELECT count(*) FROM model_score_rejections
        WHERE length(rejection_stage) > 50)),
    ('model_score_rejections', 'source_script', 'max_length', (SELECT count(*) FROM model_score_rejections
        WHERE length(source_script) > 100))
) AS audit(table_name, column_name, rule, violations)
