-- Every ascending triple of candidates, rated by banding all of the version's predictions under it.
-- uses: band_candidates
WITH triples AS (
    SELECT a.model_version, a.candidate AS low_max, b.candidate AS medium_max, c.candidate AS high_max
    FROM band_candidates a
    JOIN band_candidates b ON b.model_version = a.model_version AND b.candidate > a.candidate
    JOIN band_candidates c ON c.model_version = a.model_version AND c.candidate > b.candidate
), bands AS (
    SELECT
        triples.*,
        CASE WHEN prob < low_max THEN 1 WHEN prob < medium_max THEN 2 WHEN prob < high_max THEN 3 ELSE 4 END AS band,
        count(*) AS loans,
        sum(default_flag) / count(*) AS rate
    FROM triples JOIN holdout_predictions USING (model_version)
    GROUP BY ALL
)
SELECT
    model_version,
    row_number() OVER (PARTITION BY model_version ORDER BY low_max, medium_max, high_max)::INTEGER AS triple_number,
    low_max, medium_max, high_max,
    CASE
        WHEN count(*) < 4 THEN 'empty_band'
        WHEN list(rate ORDER BY band) <> list(rate ORDER BY rate) THEN 'rates_fall'
        ELSE 'feasible'
    END AS verdict,
    if(verdict = 'feasible', round(sum(pow(rate - [0.05, 0.15, 0.35, 0.60][band], 2) + 0.01 / loans), 8), NULL)
        AS penalty
FROM bands
GROUP BY model_version, low_max, medium_max, high_max
