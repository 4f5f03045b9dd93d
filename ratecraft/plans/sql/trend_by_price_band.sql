-- One least-squares line of Wilson score on price per price band; none when under five rows in all.
WITH v AS (SELECT price_group, price AS x, wilson_score AS y FROM catalog_snapshot
           WHERE price_group IS NOT NULL AND price IS NOT NULL AND wilson_score IS NOT NULL)
SELECT price_group, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM v WHERE (SELECT count(*) FROM v) >= 5
GROUP BY price_group
