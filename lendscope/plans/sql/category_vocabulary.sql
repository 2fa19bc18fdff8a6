-- Every category value of the valid loans, numbered from 12.
-- uses: feature_values
SELECT
    (11 + row_number() OVER (ORDER BY ordinal, category NULLS LAST))::INTEGER AS position,
    feature,
    category,
    count(*) AS loans,
    count(*) FILTER (default_flag = 1) AS defaults
FROM feature_values
WHERE origin = 'book' AND ordinal >= 12
GROUP BY ordinal, feature, category
