-- Least-squares lines of Wilson score on price and on log10 owner midpoint.
WITH price AS (SELECT price AS x, wilson_score AS y FROM catalog_snapshot WHERE price IS NOT NULL AND wilson_score IS NOT NULL),
owners AS (SELECT log10(owners_midpoint) AS x, wilson_score AS y FROM catalog_snapshot
           WHERE owners_min_known AND owners_midpoint > 0 AND wilson_score IS NOT NULL)
SELECT 'price' AS fit, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN coalesce(pow(corr(x, y), 2), 0) END AS r2
FROM price
UNION ALL
SELECT 'log_owners', count(*)::BIGINT,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN coalesce(pow(corr(x, y), 2), 0) END
FROM owners
