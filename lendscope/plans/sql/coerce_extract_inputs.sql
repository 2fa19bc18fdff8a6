-- The raw text of each supplied line as numbers, a date and trimmed categories.
-- uses: white_space
WITH numbers AS (
    SELECT
        extract_row_id,
        TRY_CAST(regexp_extract(
            COLUMNS([
                'loan_amount', 'intrest_rate', 'loan_terms_month', 'annual_income',
                'avg_days_late', 'num_30_plus_late', 'num_missed_payments', 'total_sheduled_payments'
            ]),
            '(?i)^ *([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)) *$', 1
        ) AS DOUBLE)
    FROM dataset_extracts
)
SELECT
    extract_row_id,
    CASE WHEN regexp_full_match(date_of_birth, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND date_of_birth NOT LIKE '%0000-%'
        THEN TRY_CAST(date_of_birth AS DATE) END AS date_of_birth,
    CASE WHEN isfinite(n.loan_amount) THEN n.loan_amount END AS loan_amount,
    CASE WHEN isfinite(n.intrest_rate) THEN n.intrest_rate END AS intrest_rate,
    CASE WHEN isfinite(n.loan_terms_month) THEN n.loan_terms_month END AS loan_terms_month,
    CASE WHEN isfinite(n.annual_income) THEN n.annual_income END AS annual_income,
    CASE WHEN isinf(n.avg_days_late) THEN NULL ELSE coalesce(n.avg_days_late, 0) END
        AS avg_days_late,
    CASE WHEN isinf(n.num_30_plus_late) THEN NULL ELSE coalesce(n.num_30_plus_late, 0) END
        AS num_30_plus_late,
    CASE WHEN isinf(n.num_missed_payments) THEN NULL ELSE coalesce(n.num_missed_payments, 0) END
        AS num_missed_payments,
    CASE WHEN isinf(n.total_sheduled_payments) THEN NULL ELSE coalesce(n.total_sheduled_payments, 0) END
        AS total_sheduled_payments,
    trim(gender, (FROM white_space)) AS gender,
    trim(marital_status, (FROM white_space)) AS marital_status,
    trim(employment_status, (FROM white_space)) AS employment_status,
    trim(city, (FROM white_space)) AS city,
    trim(state, (FROM white_space)) AS state,
    trim(loan_type, (FROM white_space)) AS loan_type,
    trim(colletral_type, (FROM white_space)) AS colletral_type
FROM dataset_extracts JOIN numbers n USING (extract_row_id)
