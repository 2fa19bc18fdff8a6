-- Counts of valid and rejected loans, a count per reason, and the first five loans of each kind.
-- uses: checked_rows
WITH loans AS (
    FROM checked_rows WHERE origin = 'book'
), lines AS (
    SELECT
        'summary' AS section,
        unnest([1, 2, 3]) AS position,
        unnest(['total_rows', 'valid_rows', 'rejected_rows']) AS detail,
        unnest([count(*), count(*) - count(rejection_reasons), count(rejection_reasons)]) AS row_count
    FROM loans HAVING count(*) > 0
    UNION ALL BY NAME
    SELECT 'reason' AS section, row_number() OVER (ORDER BY detail) AS position, detail, count(*) AS row_count
    FROM (SELECT unnest(messages) AS detail FROM loans) GROUP BY detail
    UNION ALL BY NAME
    SELECT
        if(rejection_reasons IS NULL, 'valid_sample', 'rejected_sample') AS section,
        row_number() OVER (PARTITION BY rejection_reasons IS NULL ORDER BY loan_id) AS position,
        rejection_reasons AS detail, loan_id, customer_id
    FROM loans QUALIFY position <= 5
)
SELECT * REPLACE (position::INTEGER AS position) FROM lines
