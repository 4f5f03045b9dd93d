-- Count, mean, sample deviation, extremes and exact quartiles of the numeric catalog columns.
WITH long AS (
  UNPIVOT (SELECT price::DOUBLE AS price, rating_ratio::DOUBLE AS rating_ratio, wilson_score::DOUBLE AS wilson_score,
                  positive_ratings::DOUBLE AS positive_ratings, negative_ratings::DOUBLE AS negative_ratings,
                  owners_midpoint::DOUBLE AS owners_midpoint, ccu::DOUBLE AS ccu, discount::DOUBLE AS discount
           FROM catalog_snapshot)
  ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
