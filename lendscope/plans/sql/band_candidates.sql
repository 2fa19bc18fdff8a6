-- Each version's candidate cut points, with the loans and defaults below them.
-- uses: probability_quantiles
SELECT
    model_version,
    row_number() OVER (PARTITION BY model_version ORDER BY candidate)::INTEGER AS position,
    candidate,
    count(*) FILTER (prob < candidate) AS loans_below,
    count(*) FILTER (prob < candidate AND default_flag = 1) AS defaults_below
FROM (
    SELECT DISTINCT model_version, round(value, 4) AS candidate
    FROM probability_quantiles
    WHERE percent <> 50 AND value > 0.01 AND value < 0.99
) JOIN holdout_predictions USING (model_version)
GROUP BY model_version, candidate
