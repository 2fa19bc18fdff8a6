-- Supplied lines per reason under the scoring rules, with the totals of all lines.
-- uses: checked_rows
SELECT reason, count(*) AS row_count, total_rows, total_rows - rejected_rows AS valid_rows, rejected_rows
FROM (
    SELECT unnest(string_split(scoring_reasons, '; ')) AS reason, total_rows, rejected_rows
    FROM (
        SELECT scoring_reasons, count(*) OVER () AS total_rows, count(scoring_reasons) OVER () AS rejected_rows
        FROM checked_rows WHERE origin = 'extract'
    )
)
GROUP BY reason, total_rows, rejected_rows
