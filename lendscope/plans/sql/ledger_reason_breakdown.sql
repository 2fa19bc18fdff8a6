-- Open rejections per single reason.
-- uses: white_space
SELECT
    reason,
    row_number() OVER (ORDER BY reason)::INTEGER AS position,
    count(*) AS occurrences,
    count(DISTINCT loan_id) AS loans,
    min(created_at) AS oldest_created_at
FROM (
    SELECT loan_id, created_at, trim(unnest(string_split(rejection_reasons, '; ')), (FROM white_space)) AS reason
    FROM model_score_rejections
)
WHERE reason <> ''
GROUP BY reason
