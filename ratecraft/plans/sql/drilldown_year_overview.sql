-- Home-page drill-down for 2025: headline figures, price-score correlation and trend line.
WITH y AS (SELECT * FROM catalog_snapshot WHERE year = 2025),
xy AS (SELECT price AS x, wilson_score AS s FROM y WHERE price IS NOT NULL AND wilson_score IS NOT NULL),
fit AS (SELECT count(*) AS n, var_pop(x) AS vx, var_pop(s) AS vs, corr(x, s) AS r,
               regr_slope(s, x) AS slope, regr_intercept(s, x) AS intercept FROM xy)
SELECT 2025::BIGINT AS year, count(*)::BIGINT AS games, coalesce(avg(price), 0) AS avg_price,
       coalesce(avg(wilson_score), 0) AS avg_wilson,
       coalesce(sum(positive_ratings + negative_ratings), 0)::BIGINT AS total_votes,
       (SELECT CASE WHEN n >= 3 AND vx > 0 AND vs > 0 THEN r END FROM fit) AS r,
       (SELECT CASE WHEN n >= 5 AND vx > 0 THEN slope END FROM fit) AS slope,
       (SELECT CASE WHEN n >= 5 AND vx > 0 THEN intercept END FROM fit) AS intercept
FROM y
