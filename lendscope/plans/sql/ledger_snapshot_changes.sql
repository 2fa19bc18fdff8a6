-- Whether each rejected loan still is as its snapshot recorded it.
-- uses: white_space
WITH snapshots AS (
    SELECT loan_id, CASE WHEN json_valid(snapshot_payload) THEN snapshot_payload::JSON END AS was
    FROM model_score_rejections
), compared AS (
    SELECT
        loan_id, customer_id, was,
        concat_ws(',',
            if(nullif(TRY_CAST(was ->> 'annual_income' AS DOUBLE), 'NaN'::DOUBLE)
                IS DISTINCT FROM annual_income::DOUBLE, 'annual_income', NULL),
            if(trim(if(json_type(was, 'city') = 'VARCHAR', was ->> 'city', NULL), (FROM white_space))
                IS DISTINCT FROM trim(city, (FROM white_space)), 'city', NULL),
            if(nullif(TRY_CAST(was ->> 'intrest_rate' AS DOUBLE), 'NaN'::DOUBLE)
                IS DISTINCT FROM intrest_rate::DOUBLE, 'intrest_rate', NULL),
            if(nullif(TRY_CAST(was ->> 'loan_amount' AS DOUBLE), 'NaN'::DOUBLE)
                IS DISTINCT FROM loan_amount::DOUBLE, 'loan_amount', NULL),
            if(nullif(TRY_CAST(was ->> 'loan_terms_month' AS DOUBLE), 'NaN'::DOUBLE)
                IS DISTINCT FROM loan_terms_month::DOUBLE, 'loan_terms_month', NULL),
            if(trim(if(json_type(was, 'state') = 'VARCHAR', was ->> 'state', NULL), (FROM white_space))
                IS DISTINCT FROM trim(state, (FROM white_space)), 'state', NULL)
        ) AS edits
    FROM snapshots LEFT JOIN (FROM loan JOIN customers USING (customer_id)) USING (loan_id)
)
SELECT
    loan_id,
    CASE
        WHEN customer_id IS NULL THEN 'gone'
        WHEN json_type(was) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN edits <> '' THEN 'changed'
        ELSE 'unchanged'
    END AS finding,
    if(finding = 'changed', edits, NULL) AS changed_fields
FROM compared
