-- One-way ANOVA of Wilson score across popularity tiers, with eta squared.
WITH RECURSIVE
anova_values AS (SELECT CASE WHEN owners_min_known IS DISTINCT FROM TRUE OR owners_midpoint IS NULL THEN '1. Very Low (<20k)'
              WHEN owners_midpoint <= 75000 THEN '2. Low (20k-100k)'
              WHEN owners_midpoint <= 350000 THEN '3. Medium (100k-500k)'
              WHEN owners_midpoint <= 1500000 THEN '4. High (500k-2M)'
              ELSE '5. Very High (>2M)' END AS g, wilson_score AS v
  FROM catalog_snapshot WHERE wilson_score IS NOT NULL),
anova_groups AS (SELECT g, count(*) AS n, avg(v) AS m, coalesce(var_samp(v), 0) AS s2 FROM anova_values GROUP BY g),
anova_stats AS (
  SELECT count(*) AS k, sum(n) AS n_all, bool_and(n >= 2) AND count(*) >= 2 AS valid,
         sum(n * m) / sum(n) AS grand, sum((n - 1) * s2) AS ssw
  FROM anova_groups),
anova_ss AS (
  SELECT s.*, (SELECT sum(n * pow(m - s.grand, 2)) FROM anova_groups) AS ssb FROM anova_stats s),
anova_f AS (
  SELECT *, CASE WHEN ssw = 0 AND ssb > 0 THEN 'Infinity'::DOUBLE
                 ELSE (ssb / (k - 1)) / (ssw / (n_all - k)) END AS f_raw
  FROM anova_ss),
anova_beta_args AS (SELECT 1 AS key, CASE WHEN isinf(f_raw) THEN 0.0 ELSE (n_all - k) / ((n_all - k) + (k - 1) * f_raw) END AS x,
         (n_all - k) / 2.0 AS a, (k - 1) / 2.0 AS b FROM anova_f WHERE valid),
anova_beta_setup AS (
  SELECT key, x, a, b, x < (a + 1) / (a + b + 2) AS direct,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN a ELSE b END AS ca,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN b ELSE a END AS cb,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN x ELSE 1 - x END AS cx
  FROM anova_beta_args WHERE x > 0 AND x < 1),
-- Lentz's continued fraction, 400 steps.
anova_beta_cf(key, m, c, d, h) AS (
  SELECT key, 0, 1.0::DOUBLE, 1.0 / (1 - (ca + cb) * cx / (ca + 1)), 1.0 / (1 - (ca + cb) * cx / (ca + 1))
  FROM anova_beta_setup
  UNION ALL
  SELECT f.key, f.m + 1,
         c2, d2, f.h * d1 * c1 * d2 * c2
  FROM (SELECT f.*, s.ca, s.cb, s.cx,
               (f.m + 1) * (s.cb - f.m - 1) * s.cx / ((s.ca - 1 + 2 * (f.m + 1)) * (s.ca + 2 * (f.m + 1))) AS aa1,
               -(s.ca + f.m + 1) * (s.ca + s.cb + f.m + 1) * s.cx
                 / ((s.ca + 2 * (f.m + 1)) * (s.ca + 1 + 2 * (f.m + 1))) AS aa2,
               1.0 / (1 + aa1 * f.d) AS d1, 1 + aa1 / f.c AS c1,
               1.0 / (1 + aa2 * d1) AS d2, 1 + aa2 / c1 AS c2
        FROM anova_beta_cf f JOIN anova_beta_setup s USING (key) WHERE f.m < 400) AS f),
anova_beta AS (
  SELECT a.key,
         CASE WHEN a.x <= 0 THEN 0.0 WHEN a.x >= 1 THEN 1.0
              WHEN s.direct THEN exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
              ELSE 1 - exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
         END AS ibeta
  FROM anova_beta_args a LEFT JOIN anova_beta_setup s USING (key) LEFT JOIN anova_beta_cf f ON f.key = a.key AND f.m = 400),
anova AS (
  SELECT k::BIGINT AS k, n_all::BIGINT AS n,
         CASE WHEN valid THEN f_raw ELSE 0 END AS f,
         CASE WHEN valid THEN (SELECT ibeta FROM anova_beta) ELSE 1 END AS p,
         CASE WHEN NOT valid THEN 0 WHEN ssb + ssw = 0 THEN 0 ELSE ssb / (ssb + ssw) END AS eta_sq,
         valid
  FROM anova_f)
SELECT k, n, f, p, eta_sq,
       CASE WHEN NOT valid THEN 'N/A' WHEN eta_sq < 0.06 THEN 'SMALL' WHEN eta_sq < 0.14 THEN 'MEDIUM' ELSE 'LARGE' END AS eta_label,
       valid,
       CASE WHEN valid AND p < 0.05 THEN 'Significant difference across tiers' ELSE 'No significant difference' END AS verdict
FROM anova
