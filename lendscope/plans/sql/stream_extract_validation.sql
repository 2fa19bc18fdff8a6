-- Supplied lines per sender and single reason; lines without a reason count as valid.
-- uses: checked_rows
SELECT sender, reason, count(*) AS row_count
FROM (
    SELECT sender, unnest(if(len(messages) = 0, ['valid'], messages)) AS reason
    FROM checked_rows WHERE origin = 'extract'
)
GROUP BY sender, reason
