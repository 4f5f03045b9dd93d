-- Count, mean, sample deviation, extremes and exact quartiles of Wilson score for free and paid items.
SELECT CASE WHEN is_free = 1 THEN 'free' ELSE 'paid' END AS grp, count(*)::BIGINT AS count,
       avg(wilson_score) AS mean, stddev_samp(wilson_score) AS std, min(wilson_score) AS min,
       quantile_cont(wilson_score, 0.25) AS p25, quantile_cont(wilson_score, 0.5) AS p50,
       quantile_cont(wilson_score, 0.75) AS p75, max(wilson_score) AS max
FROM catalog_snapshot WHERE wilson_score IS NOT NULL AND is_free IN (0, 1)
GROUP BY 1
