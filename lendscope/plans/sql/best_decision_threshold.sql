-- The sweep's best row per version.
-- uses: threshold_sweep
SELECT model_version, threshold, balanced_accuracy, f1, precision, recall
FROM threshold_sweep
QUALIFY row_number() OVER (
    PARTITION BY model_version ORDER BY balanced_accuracy DESC, f1 DESC, recall DESC, abs(threshold - 0.5), threshold
) = 1
