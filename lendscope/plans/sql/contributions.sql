-- What each feature of each scorable row adds to its log-odds under each bundle that has terms.
-- uses: feature_values
SELECT
    b.bundle_id, origin, row_id, f.feature,
    if(ordinal < 12, weight * (number - center) / spread, coalesce(weight, 0)) AS contribution
FROM feature_values f
JOIN model_bundles b ON b.bundle_id IN (SELECT bundle_id FROM model_terms)
LEFT JOIN model_terms t
    ON t.bundle_id = b.bundle_id AND t.feature = f.feature AND t.category IS NOT DISTINCT FROM f.category
