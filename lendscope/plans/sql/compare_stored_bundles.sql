-- The valid loans per bundle and band.
-- uses: bundle_scores, training_input
SELECT
    bundle_id,
    coalesce(b.model_version, 'v2_logreg_guarded') AS model_version,
    risk_band,
    count(loan_id) AS loans,
    count(*) FILTER (default_flag = 1) AS defaults,
    coalesce((defaults * 20000 + loans) // nullif(2 * loans, 0) / 10000, 0) AS default_rate,
    avg(prob) AS mean_prob
FROM (
    SELECT bundle_id, model_version, unnest(['Low', 'Medium', 'High', 'Very High']) AS risk_band
    FROM model_bundles SEMI JOIN model_terms USING (bundle_id)
) b
LEFT JOIN (FROM bundle_scores JOIN training_input USING (loan_id)) USING (bundle_id, risk_band)
GROUP BY bundle_id, b.model_version, risk_band
