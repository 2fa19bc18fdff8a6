-- The three largest contributions to each valid loan's log-odds under the current bundle.
-- uses: contributions, current_bundle
SELECT
    row_id AS loan_id,
    row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature)::INTEGER AS position,
    feature,
    contribution
FROM contributions
WHERE origin = 'book' AND bundle_id = (FROM current_bundle)
QUALIFY position <= 3
