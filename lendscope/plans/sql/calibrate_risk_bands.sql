-- Each version's best feasible triple, or else its repaired quartiles.
-- uses: band_triple_search, quartile_cut_points
FROM (
    SELECT model_version, 'search' AS method, t.low_max, t.medium_max, t.high_max, penalty
    FROM band_triple_search t JOIN quartile_cut_points USING (model_version)
    WHERE verdict = 'feasible' AND loans >= 4 AND distinct_probs >= 4
    UNION ALL
    SELECT model_version, 'quartiles', low_max, medium_max, high_max, NULL FROM quartile_cut_points
)
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY penalty NULLS LAST, low_max, medium_max, high_max) = 1
