-- Error rates per version and borrower group or loan type.
SELECT
    model_version, attribute, segment,
    count(*) FILTER (prob >= 0.5 AND default_flag = 1) AS tp,
    count(*) FILTER (prob >= 0.5 AND default_flag = 0) AS fp,
    count(*) FILTER (prob < 0.5 AND default_flag = 0) AS tn,
    count(*) FILTER (prob < 0.5 AND default_flag = 1) AS fn,
    avg((prob >= 0.5)::INTEGER) AS flagged_share,
    coalesce(avg((prob >= 0.5)::INTEGER) FILTER (default_flag = 1), 0) AS recall,
    coalesce(avg((prob >= 0.5)::INTEGER) FILTER (default_flag = 0), 0) AS false_positive_rate
FROM (
    SELECT
        *,
        unnest(['gender', 'marital_status', 'employment_status', 'loan_type']) AS attribute,
        unnest([gender, marital_status, employment_status, loan_type]) AS segment
    FROM holdout_predictions JOIN loan USING (loan_id) JOIN customers USING (customer_id)
)
GROUP BY model_version, attribute, segment
