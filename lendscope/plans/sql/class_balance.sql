-- The two classes of the valid loans, their weights, and how a model on them is evaluated.
-- uses: training_input
SELECT
    default_flag, loans, total / (2 * loans) AS class_weight,
    if(total < 6 OR smaller < 2, 'training_fallback', 'stratified_cross_validation') AS validation_mode,
    if(total < 6 OR smaller < 2, 0, least(5, smaller))::INTEGER AS folds
FROM (
    SELECT default_flag, count(*) AS loans, sum(count(*)) OVER () AS total, min(count(*)) OVER () AS smaller
    FROM training_input
    GROUP BY default_flag
)
