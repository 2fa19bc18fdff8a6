-- The mean and population deviation of each numeric feature over the valid loans.
-- uses: feature_values
SELECT feature, avg(number) AS center, if(min(number) = max(number), 1, stddev_pop(number)) AS spread
FROM feature_values
WHERE origin = 'book' AND ordinal < 12
GROUP BY feature
