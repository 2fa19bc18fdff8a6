-- Scores per class and on average at each version's best threshold.
-- uses: best_decision_threshold
WITH decided AS (
    SELECT model_version, default_flag, (prob >= threshold)::INTEGER AS predicted
    FROM holdout_predictions JOIN best_decision_threshold USING (model_version)
), tallies AS (
    SELECT
        model_version, class,
        count(*) FILTER (default_flag = class AND predicted = class) AS hits,
        count(*) FILTER (predicted = class) AS claimed,
        count(*) FILTER (default_flag = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM decided)
    GROUP BY model_version, class
), classes AS (
    SELECT
        model_version, class::VARCHAR AS line,
        coalesce(hits / nullif(claimed, 0), 0) AS precision,
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(claimed + support, 0), 0) AS f1,
        support
    FROM tallies
)
FROM classes
UNION ALL
SELECT model_version, 'accuracy', NULL, NULL, avg((default_flag = predicted)::INTEGER), count(*)
FROM decided GROUP BY model_version
UNION ALL
SELECT model_version, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_version
UNION ALL
SELECT
    model_version, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_version
