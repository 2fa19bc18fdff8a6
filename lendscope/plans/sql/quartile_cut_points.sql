-- Each version's quartiles, and the same clamped and pushed apart.
-- uses: probability_quantiles
WITH quartiles AS (
    SELECT
        model_version,
        list(value ORDER BY percent) AS q,
        list(least(greatest(value, 0.01), 0.99) ORDER BY percent) AS clamped
    FROM probability_quantiles WHERE percent IN (25, 50, 75) GROUP BY model_version
), sizes AS (
    SELECT model_version, count(*) AS loans, count(DISTINCT prob) AS distinct_probs
    FROM holdout_predictions GROUP BY model_version
)
SELECT
    sizes.*, q[1] AS q25, q[2] AS q50, q[3] AS q75,
    clamped[1] AS low_max,
    if(clamped[2] > low_max, clamped[2], least(low_max + 0.01, 0.99)) AS medium_max,
    if(clamped[3] > medium_max, clamped[3], least(medium_max + 0.01, 0.99)) AS high_max
FROM sizes JOIN quartiles USING (model_version)
