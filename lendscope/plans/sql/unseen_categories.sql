-- The category values of valid loans that have no term in the current bundle.
-- uses: category_vocabulary, training_input, current_bundle
SELECT feature, category, loans, loans / (SELECT count(*) FROM training_input) AS share
FROM category_vocabulary v
ANTI JOIN (FROM model_terms WHERE bundle_id = (FROM current_bundle)) t
    ON t.feature = v.feature AND t.category IS NOT DISTINCT FROM v.category
