-- Each version's quantiles, interpolated between neighbours in the sorted list of all its probabilities.
SELECT
    model_version, percent,
    sorted[hundredths // 100 + 1]
        + (sorted[(hundredths + 99) // 100 + 1] - sorted[hundredths // 100 + 1]) * (mod(hundredths, 100) / 100) AS value
FROM (
    SELECT *, percent * (len(sorted) - 1) AS hundredths
    FROM (
        SELECT model_version, list_sort(list(prob)) AS sorted, unnest([15, 25, 35, 45, 50, 55, 65, 75, 85]) AS percent
        FROM holdout_predictions
        GROUP BY model_version
    )
)
