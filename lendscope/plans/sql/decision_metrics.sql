-- The sweep's row at the default threshold.
-- uses: threshold_sweep
SELECT * EXCLUDE (percent, threshold) FROM threshold_sweep WHERE percent = 50
