-- What two passes in a row do.
-- uses: pending_loans, rejection_records, rejection_ledger_clear
WITH passes (pass_number, pending_rows, rejected_rows) AS (
    VALUES
        (1, (SELECT count(*) FROM pending_loans), (SELECT count(*) FROM rejection_records)),
        (2, (SELECT count(*) FROM rejection_records), (SELECT count(*) FROM rejection_records))
)
SELECT
    pass_number, pending_rows, pending_rows - rejected_rows AS scored_rows, rejected_rows,
    CASE WHEN pending_rows > rejected_rows
        THEN (SELECT count(*) FROM model_score_rejections) - (SELECT count(*) FROM rejection_ledger_clear)
    END AS cleared_rejections,
    CASE
        WHEN pending_rows = 0 THEN 'No new loans found to score.'
        WHEN pending_rows = rejected_rows THEN 'All pending loans failed validation.'
        ELSE 'Pending loans scored successfully.'
    END AS message
FROM passes
