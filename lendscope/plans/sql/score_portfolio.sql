-- The score of each valid loan under the current bundle.
-- uses: bundle_scores, current_bundle
SELECT * EXCLUDE (bundle_id) FROM bundle_scores WHERE bundle_id = (FROM current_bundle)
