-- The size and default rate of each version's calibrated bands.
-- uses: calibrate_risk_bands
SELECT
    model_version,
    risk_band,
    count(*) FILTER (band = risk_band) AS loans,
    count(*) FILTER (band = risk_band AND default_flag = 1) AS defaults,
    coalesce((defaults * 20000 + loans) // nullif(2 * loans, 0) / 10000, 0) AS default_rate
FROM (
    SELECT
        *,
        unnest(['Low', 'Medium', 'High', 'Very High']) AS risk_band,
        CASE
            WHEN prob < low_max THEN 'Low' WHEN prob < medium_max THEN 'Medium' WHEN prob < high_max THEN 'High'
            ELSE 'Very High'
        END AS band
    FROM holdout_predictions JOIN calibrate_risk_bands USING (model_version)
)
GROUP BY model_version, risk_band
