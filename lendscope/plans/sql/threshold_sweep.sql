-- Every prediction against every whole percent from 5 to 95. Metrics are rounded half up in whole numbers.
WITH counts AS (
    SELECT
        model_version, percent::INTEGER AS percent, percent / 100 AS threshold,
        count(*) FILTER (prob >= percent / 100 AND default_flag = 1) AS tp,
        count(*) FILTER (prob >= percent / 100 AND default_flag = 0) AS fp,
        count(*) FILTER (prob < percent / 100 AND default_flag = 0) AS tn,
        count(*) FILTER (prob < percent / 100 AND default_flag = 1) AS fn
    FROM (SELECT *, unnest(range(5, 96)) AS percent FROM holdout_predictions)
    GROUP BY 1, 2, 3
), rounded AS (
    SELECT *, list_transform(
        [
            if((tp + fn) * (tn + fp) > 0,
                [tp * (tn + fp) + tn * (tp + fn), 2 * (tp + fn) * (tn + fp)], [tp + tn, tp + fp + tn + fn]),
            [2 * tp, 2 * tp + fp + fn],
            [tp, tp + fp],
            [tp, tp + fn]
        ],
        lambda ratio: coalesce((ratio[1]::HUGEINT * 20000 + ratio[2]) // nullif(2 * ratio[2], 0) / 10000, 0)
    ) AS metrics
    FROM counts
)
SELECT
    * EXCLUDE (metrics),
    metrics[1] AS balanced_accuracy, metrics[2] AS f1, metrics[3] AS precision, metrics[4] AS recall
FROM rounded
