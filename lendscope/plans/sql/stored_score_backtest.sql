-- The outcomes of the stored scores per version and band.
SELECT
    model_version,
    risk_band,
    count(*) AS loans,
    sum(outcome)::BIGINT AS defaults,
    avg(outcome) AS default_rate,
    avg(prob_default) AS mean_prob,
    avg(pow(prob_default - outcome, 2)) AS brier_score,
    (MAP {'Low': 0.05, 'Medium': 0.15, 'High': 0.35, 'Very High': 0.60})[risk_band]::DOUBLE AS target_rate
FROM model_score
JOIN (SELECT loan_id, (loan_status IS NOT DISTINCT FROM 'Default')::INTEGER AS outcome FROM loan) USING (loan_id)
GROUP BY model_version, risk_band
