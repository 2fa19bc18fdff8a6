-- Each state's ten active loans with the highest stored probability.
-- uses: white_space
WITH active AS (
    SELECT trim(state, (FROM white_space)) AS state, loan_id, loan.customer_id, loan_amount, prob_default, risk_band
    FROM loan JOIN customers USING (customer_id) JOIN model_score USING (loan_id)
    WHERE loan_status = 'Active' AND prob_default IS NOT NULL
)
SELECT
    state,
    row_number() OVER (PARTITION BY state ORDER BY prob_default DESC, loan_amount DESC NULLS LAST, loan_id)::INTEGER
        AS position,
    * EXCLUDE (state)
FROM active
WHERE state <> ''
QUALIFY position <= 10
