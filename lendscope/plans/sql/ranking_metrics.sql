-- ROC AUC from the mean ranks of the defaults, average precision as their mean precision, and the Brier score.
WITH ranked AS (
    SELECT
        *,
        (rank() OVER up + count(*) OVER up) / 2 AS middle_rank,
        avg(default_flag) OVER (PARTITION BY model_version ORDER BY prob DESC) AS precision_here
    FROM holdout_predictions
    WINDOW up AS (PARTITION BY model_version ORDER BY prob)
)
SELECT
    model_version,
    count(*) AS loans,
    sum(default_flag)::BIGINT AS defaults,
    round(
        (sum(middle_rank * default_flag) - defaults * (defaults + 1) / 2) / nullif(defaults * (loans - defaults), 0), 4
    ) AS roc_auc,
    round(avg(precision_here) FILTER (default_flag = 1), 4) AS average_precision,
    round(avg(pow(prob - default_flag, 2)), 4) AS brier_score
FROM ranked
GROUP BY model_version
