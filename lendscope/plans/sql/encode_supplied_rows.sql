-- The model input of each scorable supplied line, under the scales and vocabulary of the book.
-- uses: feature_values, feature_scales, category_vocabulary
SELECT
    row_id AS extract_row_id,
    (SELECT 12 + count(*) FROM category_vocabulary)::INTEGER AS input_size,
    list((number - center) / spread ORDER BY ordinal) FILTER (ordinal < 12) AS numerics,
    coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS hot_positions
FROM feature_values f
LEFT JOIN feature_scales s ON s.feature = f.feature
LEFT JOIN category_vocabulary v ON v.feature = f.feature AND v.category IS NOT DISTINCT FROM f.category
WHERE origin = 'extract'
GROUP BY row_id
