-- The stored scores under the default cut points.
SELECT *, stored_band IS DISTINCT FROM risk_band AS changed
FROM (
    SELECT
        loan_id, prob_default, risk_band AS stored_band,
        CASE
            WHEN prob_default >= 0.50 THEN 'Very High' WHEN prob_default >= 0.25 THEN 'High'
            WHEN prob_default >= 0.10 THEN 'Medium' WHEN prob_default < 0.10 THEN 'Low'
        END AS risk_band
    FROM model_score
)
