-- Each supplied line's verdict under the training rules.
-- uses: checked_rows
SELECT extract_row_id, rejection_reasons IS NULL AS is_valid, rejection_reasons
FROM checked_rows
WHERE origin = 'extract'
