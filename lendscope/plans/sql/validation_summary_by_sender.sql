-- Each sender's valid and rejected lines, and its commonest reason.
-- uses: checked_rows, stream_extract_validation
WITH totals AS (
    SELECT
        sender,
        count(*) AS total_rows,
        count(*) - count(rejection_reasons) AS valid_rows,
        count(rejection_reasons) AS rejected_rows
    FROM checked_rows WHERE origin = 'extract' GROUP BY sender
), commonest AS (
    FROM stream_extract_validation WHERE reason <> 'valid'
    QUALIFY row_number() OVER (PARTITION BY sender ORDER BY row_count DESC, reason) = 1
)
SELECT t.*, reason AS top_reason, coalesce(row_count, 0) AS top_reason_rows
FROM totals t LEFT JOIN commonest c ON t.sender IS NOT DISTINCT FROM c.sender
