-- The points of each version's ROC and precision-recall curves.
SELECT DISTINCT
    model_version,
    prob,
    (sum(default_flag) OVER down)::BIGINT AS tp,
    (sum(1 - default_flag) OVER down)::BIGINT AS fp,
    tp / (tp + fp) AS precision,
    tp / nullif(sum(default_flag) OVER version, 0) AS recall,
    fp / nullif(sum(1 - default_flag) OVER version, 0) AS false_positive_rate
FROM holdout_predictions
WINDOW version AS (PARTITION BY model_version), down AS (PARTITION BY model_version ORDER BY prob DESC)
