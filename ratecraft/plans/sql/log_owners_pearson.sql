-- Pearson test of log10 owner midpoint against Wilson score on rows with a known lower bound.
WITH RECURSIVE
pearson_xy AS (SELECT log10(owners_midpoint) AS x, wilson_score AS y FROM catalog_snapshot
  WHERE owners_min_known AND owners_midpoint > 0 AND wilson_score IS NOT NULL),
pearson_stats AS (
  SELECT count(*) AS n, count(*) >= 3 AS valid,
         CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r_raw
  FROM pearson_xy),
pearson_beta_args AS (SELECT 1 AS key, 1 - r_raw * r_raw AS x, (n - 2) / 2.0 AS a, 0.5 AS b FROM pearson_stats WHERE valid AND r_raw IS NOT NULL),
pearson_beta_setup AS (
  SELECT key, x, a, b, x < (a + 1) / (a + b + 2) AS direct,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN a ELSE b END AS ca,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN b ELSE a END AS cb,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN x ELSE 1 - x END AS cx
  FROM pearson_beta_args WHERE x > 0 AND x < 1),
-- Lentz's continued fraction, 400 steps.
pearson_beta_cf(key, m, c, d, h) AS (
  SELECT key, 0, 1.0::DOUBLE, 1.0 / (1 - (ca + cb) * cx / (ca + 1)), 1.0 / (1 - (ca + cb) * cx / (ca + 1))
  FROM pearson_beta_setup
  UNION ALL
  SELECT f.key, f.m + 1,
         c2, d2, f.h * d1 * c1 * d2 * c2
  FROM (SELECT f.*, s.ca, s.cb, s.cx,
               (f.m + 1) * (s.cb - f.m - 1) * s.cx / ((s.ca - 1 + 2 * (f.m + 1)) * (s.ca + 2 * (f.m + 1))) AS aa1,
               -(s.ca + f.m + 1) * (s.ca + s.cb + f.m + 1) * s.cx
                 / ((s.ca + 2 * (f.m + 1)) * (s.ca + 1 + 2 * (f.m + 1))) AS aa2,
               1.0 / (1 + aa1 * f.d) AS d1, 1 + aa1 / f.c AS c1,
               1.0 / (1 + aa2 * d1) AS d2, 1 + aa2 / c1 AS c2
        FROM pearson_beta_cf f JOIN pearson_beta_setup s USING (key) WHERE f.m < 400) AS f),
pearson_beta AS (
  SELECT a.key,
         CASE WHEN a.x <= 0 THEN 0.0 WHEN a.x >= 1 THEN 1.0
              WHEN s.direct THEN exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
              ELSE 1 - exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
         END AS ibeta
  FROM pearson_beta_args a LEFT JOIN pearson_beta_setup s USING (key) LEFT JOIN pearson_beta_cf f ON f.key = a.key AND f.m = 400),
pearson AS (
  SELECT n::BIGINT AS n, CASE WHEN valid THEN r_raw ELSE 0 END AS r,
         CASE WHEN valid THEN r_raw * r_raw ELSE 0 END AS r2,
         CASE WHEN NOT valid THEN 1 WHEN r_raw IS NULL THEN NULL ELSE (SELECT ibeta FROM pearson_beta) END AS p,
         valid
  FROM pearson_stats)
SELECT n, r, r2, p, valid FROM pearson
