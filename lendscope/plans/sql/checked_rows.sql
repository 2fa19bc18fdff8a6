-- The loans of the book and the supplied lines, each with its features and the list of rules that it breaks.
-- uses: white_space, model_dataset, coerce_extract_inputs
WITH inputs AS (
    SELECT 'book' AS origin, * REPLACE (
        loan_amount::DOUBLE AS loan_amount,
        intrest_rate::DOUBLE AS intrest_rate,
        loan_terms_month::DOUBLE AS loan_terms_month,
        annual_income::DOUBLE AS annual_income,
        num_30_plus_late::DOUBLE AS num_30_plus_late,
        num_missed_payments::DOUBLE AS num_missed_payments,
        total_sheduled_payments::DOUBLE AS total_sheduled_payments,
        trim(gender, (FROM white_space)) AS gender,
        trim(marital_status, (FROM white_space)) AS marital_status,
        trim(employment_status, (FROM white_space)) AS employment_status,
        trim(city, (FROM white_space)) AS city,
        trim(state, (FROM white_space)) AS state,
        trim(loan_type, (FROM white_space)) AS loan_type,
        trim(colletral_type, (FROM white_space)) AS colletral_type
    )
    FROM model_dataset
    UNION ALL BY NAME
    SELECT 'extract' AS origin, c.*, sender, loan_id, customer_id, default_flag
    FROM coerce_extract_inputs c JOIN dataset_extracts USING (extract_row_id)
), featured AS (
    SELECT
        *,
        (DATE '2025-01-01' - date_of_birth) / 365.25::DOUBLE AS age_years,
        loan_amount / nullif(coalesce(annual_income, 0) + 1, 0) AS loan_to_income_ratio,
        num_missed_payments / nullif(total_sheduled_payments + 1, 0) AS missed_payment_percentage,
        (lower(coalesce(colletral_type, '')) NOT IN ('', 'none', 'null', 'nan'))::INTEGER AS is_secured,
        count(*) OVER (PARTITION BY origin, loan_id) AS copies
    FROM inputs
)
SELECT
    *,
    list_filter([
        if(copies = 1, NULL, 'duplicate loan_id in dataset'),
        if(loan_id IS NOT NULL, NULL, 'missing loan_id'),
        if(customer_id IS NOT NULL, NULL, 'missing customer_id'),
        if(date_of_birth IS NOT NULL, NULL, 'invalid or missing date_of_birth'),
        if(age_years BETWEEN 18 AND 100, NULL, 'age_years must be between 18 and 100'),
        if(loan_amount > 0, NULL, 'loan_amount must be greater than 0'),
        if(annual_income > 0, NULL, 'annual_income must be greater than 0'),
        if(intrest_rate BETWEEN 0 AND 60, NULL, 'intrest_rate must be between 0 and 60'),
        if(loan_terms_month > 0 AND loan_terms_month <= 480, NULL, 'loan_terms_month must be between 1 and 480'),
        if(avg_days_late >= 0, NULL, 'avg_days_late cannot be negative'),
        if(num_30_plus_late >= 0, NULL, 'num_30_plus_late cannot be negative'),
        if(num_missed_payments >= 0, NULL, 'num_missed_payments cannot be negative'),
        if(total_sheduled_payments >= 0, NULL, 'total_sheduled_payments cannot be negative'),
        if(num_missed_payments > total_sheduled_payments,
            'num_missed_payments cannot exceed total_sheduled_payments', NULL),
        if(num_30_plus_late > total_sheduled_payments,
            'num_30_plus_late cannot exceed total_sheduled_payments', NULL),
        if(city <> '', NULL, 'city is required'),
        if(state <> '', NULL, 'state is required'),
        if(gender IN ('Male', 'Female', 'Other'),
            NULL, 'gender must match allowed values'),
        if(marital_status IN ('Single', 'Married', 'Divorced', 'Widowed'),
            NULL, 'marital_status must match allowed values'),
        if(employment_status IN ('Employed', 'Business', 'Retired', 'Student', 'Unemployed'),
            NULL, 'employment_status must match allowed values'),
        if(loan_type IN ('Home', 'Education', 'Business', 'Personal', 'Gold', 'Agriculture'),
            NULL, 'loan_type must match allowed values'),
        if(default_flag IN (0, 1), NULL, 'default_flag must be 0 or 1')
    ], lambda message: message IS NOT NULL) AS messages,
    nullif(array_to_string(messages, '; '), '') AS rejection_reasons,
    nullif(array_to_string(list_filter(messages, lambda message: message NOT LIKE 'default_flag%'), '; '), '')
        AS scoring_reasons
FROM featured
