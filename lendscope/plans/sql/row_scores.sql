-- The probability and band of each scorable row under each bundle that has terms.
-- uses: contributions
WITH probabilities AS (
    SELECT
        bundle_id, origin, row_id,
        coalesce(model_version, 'v2_logreg_guarded') AS model_version,
        if(low_max + medium_max + high_max IS NULL, [0.10, 0.25, 0.50], [low_max, medium_max, high_max]) AS cuts,
        1 / (1 + exp(least(700, -(max(intercept) + sum(contribution))))) AS prob
    FROM contributions JOIN model_bundles USING (bundle_id)
    GROUP BY ALL
)
SELECT
    bundle_id, origin, row_id, prob, prob::DECIMAL(6, 4) AS prob_default,
    CASE
        WHEN prob < cuts[1] THEN 'Low' WHEN prob < cuts[2] THEN 'Medium' WHEN prob < cuts[3] THEN 'High'
        ELSE 'Very High'
    END AS risk_band,
    model_version
FROM probabilities
