-- Each supplied line's score under the current bundle, or its reasons.
-- uses: checked_rows, row_scores, current_bundle
SELECT
    extract_row_id, loan_id, customer_id, prob_default, risk_band, model_version, scoring_reasons AS rejection_reasons
FROM (FROM checked_rows WHERE origin = 'extract')
LEFT JOIN (FROM row_scores WHERE origin = 'extract' AND bundle_id = (FROM current_bundle)) ON row_id = extract_row_id
