-- Each quarter's feature means against the centers and spreads of the current bundle.
-- uses: feature_values, current_bundle
SELECT
    date_trunc('quarter', disdursment_date)::DATE AS quarter_start,
    feature,
    count(*) AS loans,
    avg(number) AS mean_value,
    (avg(number) - center) / spread AS shift,
    count(*) FILTER (abs(number - center) > 3 * spread) AS outliers
FROM feature_values JOIN loan ON origin = 'book' AND row_id = loan_id JOIN model_terms USING (feature)
WHERE ordinal < 12 AND disdursment_date IS NOT NULL AND bundle_id = (FROM current_bundle)
GROUP BY quarter_start, feature, center, spread
