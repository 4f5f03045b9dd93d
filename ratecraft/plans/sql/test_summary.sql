-- The four-row test table: Welch t-test, Pearson correlation and two ANOVAs.
WITH RECURSIVE
welch_groups AS (
  SELECT count_if(is_free = 0) AS n_paid, count_if(is_free = 1) AS n_free,
         avg(wilson_score) FILTER (WHERE is_free = 0) AS m_paid, avg(wilson_score) FILTER (WHERE is_free = 1) AS m_free,
         var_samp(wilson_score) FILTER (WHERE is_free = 0) AS v_paid, var_samp(wilson_score) FILTER (WHERE is_free = 1) AS v_free
  FROM catalog_snapshot WHERE wilson_score IS NOT NULL),
welch_stats AS (
  SELECT *, n_paid >= 30 AND n_free >= 30 AS valid,
         (m_paid - m_free) / sqrt(v_paid / n_paid + v_free / n_free) AS t_raw,
         pow(v_paid / n_paid + v_free / n_free, 2)
           / (pow(v_paid / n_paid, 2) / (n_paid - 1) + pow(v_free / n_free, 2) / (n_free - 1)) AS df_raw
  FROM welch_groups),
welch_beta_args AS (SELECT 1 AS key, df_raw / (df_raw + t_raw * t_raw) AS x, df_raw / 2 AS a, 0.5 AS b FROM welch_stats WHERE valid),
welch_beta_setup AS (
  SELECT key, x, a, b, x < (a + 1) / (a + b + 2) AS direct,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN a ELSE b END AS ca,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN b ELSE a END AS cb,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN x ELSE 1 - x END AS cx
  FROM welch_beta_args WHERE x > 0 AND x < 1),
-- Lentz's continued fraction, 400 steps.
welch_beta_cf(key, m, c, d, h) AS (
  SELECT key, 0, 1.0::DOUBLE, 1.0 / (1 - (ca + cb) * cx / (ca + 1)), 1.0 / (1 - (ca + cb) * cx / (ca + 1))
  FROM welch_beta_setup
  UNION ALL
  SELECT f.key, f.m + 1,
         c2, d2, f.h * d1 * c1 * d2 * c2
  FROM (SELECT f.*, s.ca, s.cb, s.cx,
               (f.m + 1) * (s.cb - f.m - 1) * s.cx / ((s.ca - 1 + 2 * (f.m + 1)) * (s.ca + 2 * (f.m + 1))) AS aa1,
               -(s.ca + f.m + 1) * (s.ca + s.cb + f.m + 1) * s.cx
                 / ((s.ca + 2 * (f.m + 1)) * (s.ca + 1 + 2 * (f.m + 1))) AS aa2,
               1.0 / (1 + aa1 * f.d) AS d1, 1 + aa1 / f.c AS c1,
               1.0 / (1 + aa2 * d1) AS d2, 1 + aa2 / c1 AS c2
        FROM welch_beta_cf f JOIN welch_beta_setup s USING (key) WHERE f.m < 400) AS f),
welch_beta AS (
  SELECT a.key,
         CASE WHEN a.x <= 0 THEN 0.0 WHEN a.x >= 1 THEN 1.0
              WHEN s.direct THEN exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
              ELSE 1 - exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
         END AS ibeta
  FROM welch_beta_args a LEFT JOIN welch_beta_setup s USING (key) LEFT JOIN welch_beta_cf f ON f.key = a.key AND f.m = 400),
welch AS (
  SELECT n_paid::BIGINT AS n_paid, n_free::BIGINT AS n_free,
         CASE WHEN valid THEN m_paid ELSE 0 END AS mean_paid, CASE WHEN valid THEN m_free ELSE 0 END AS mean_free,
         CASE WHEN valid THEN sqrt(v_paid) ELSE 0 END AS std_paid, CASE WHEN valid THEN sqrt(v_free) ELSE 0 END AS std_free,
         CASE WHEN valid THEN t_raw ELSE 0 END AS t, CASE WHEN valid THEN df_raw END AS df,
         CASE WHEN valid THEN (SELECT ibeta FROM welch_beta) ELSE 1 END AS p, valid
  FROM welch_stats),
cohen AS (
  SELECT CASE WHEN NOT (n_paid >= 30 AND n_free >= 30) THEN 0
              WHEN sqrt(((n_paid - 1) * v_paid + (n_free - 1) * v_free) / (n_paid + n_free - 2)) = 0 THEN 0
              ELSE (m_paid - m_free) / sqrt(((n_paid - 1) * v_paid + (n_free - 1) * v_free) / (n_paid + n_free - 2)) END AS d
  FROM welch_groups),
pearson_xy AS (SELECT price AS x, wilson_score AS y FROM catalog_snapshot WHERE price IS NOT NULL AND wilson_score IS NOT NULL),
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
  FROM pearson_stats),
band_values AS (SELECT price_group AS g, wilson_score AS v FROM catalog_snapshot WHERE price_group IS NOT NULL AND wilson_score IS NOT NULL),
band_groups AS (SELECT g, count(*) AS n, avg(v) AS m, coalesce(var_samp(v), 0) AS s2 FROM band_values GROUP BY g),
band_stats AS (
  SELECT count(*) AS k, sum(n) AS n_all, bool_and(n >= 2) AND count(*) >= 2 AS valid,
         sum(n * m) / sum(n) AS grand, sum((n - 1) * s2) AS ssw
  FROM band_groups),
band_ss AS (
  SELECT s.*, (SELECT sum(n * pow(m - s.grand, 2)) FROM band_groups) AS ssb FROM band_stats s),
band_f AS (
  SELECT *, CASE WHEN ssw = 0 AND ssb > 0 THEN 'Infinity'::DOUBLE
                 ELSE (ssb / (k - 1)) / (ssw / (n_all - k)) END AS f_raw
  FROM band_ss),
band_beta_args AS (SELECT 1 AS key, CASE WHEN isinf(f_raw) THEN 0.0 ELSE (n_all - k) / ((n_all - k) + (k - 1) * f_raw) END AS x,
         (n_all - k) / 2.0 AS a, (k - 1) / 2.0 AS b FROM band_f WHERE valid),
band_beta_setup AS (
  SELECT key, x, a, b, x < (a + 1) / (a + b + 2) AS direct,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN a ELSE b END AS ca,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN b ELSE a END AS cb,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN x ELSE 1 - x END AS cx
  FROM band_beta_args WHERE x > 0 AND x < 1),
-- Lentz's continued fraction, 400 steps.
band_beta_cf(key, m, c, d, h) AS (
  SELECT key, 0, 1.0::DOUBLE, 1.0 / (1 - (ca + cb) * cx / (ca + 1)), 1.0 / (1 - (ca + cb) * cx / (ca + 1))
  FROM band_beta_setup
  UNION ALL
  SELECT f.key, f.m + 1,
         c2, d2, f.h * d1 * c1 * d2 * c2
  FROM (SELECT f.*, s.ca, s.cb, s.cx,
               (f.m + 1) * (s.cb - f.m - 1) * s.cx / ((s.ca - 1 + 2 * (f.m + 1)) * (s.ca + 2 * (f.m + 1))) AS aa1,
               -(s.ca + f.m + 1) * (s.ca + s.cb + f.m + 1) * s.cx
                 / ((s.ca + 2 * (f.m + 1)) * (s.ca + 1 + 2 * (f.m + 1))) AS aa2,
               1.0 / (1 + aa1 * f.d) AS d1, 1 + aa1 / f.c AS c1,
               1.0 / (1 + aa2 * d1) AS d2, 1 + aa2 / c1 AS c2
        FROM band_beta_cf f JOIN band_beta_setup s USING (key) WHERE f.m < 400) AS f),
band_beta AS (
  SELECT a.key,
         CASE WHEN a.x <= 0 THEN 0.0 WHEN a.x >= 1 THEN 1.0
              WHEN s.direct THEN exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
              ELSE 1 - exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
         END AS ibeta
  FROM band_beta_args a LEFT JOIN band_beta_setup s USING (key) LEFT JOIN band_beta_cf f ON f.key = a.key AND f.m = 400),
band AS (
  SELECT k::BIGINT AS k, n_all::BIGINT AS n,
         CASE WHEN valid THEN f_raw ELSE 0 END AS f,
         CASE WHEN valid THEN (SELECT ibeta FROM band_beta) ELSE 1 END AS p,
         CASE WHEN NOT valid THEN 0 WHEN ssb + ssw = 0 THEN 0 ELSE ssb / (ssb + ssw) END AS eta_sq,
         valid
  FROM band_f),
tier_values AS (SELECT CASE WHEN owners_min_known IS DISTINCT FROM TRUE OR owners_midpoint IS NULL THEN '1. Very Low (<20k)'
              WHEN owners_midpoint <= 75000 THEN '2. Low (20k-100k)'
              WHEN owners_midpoint <= 350000 THEN '3. Medium (100k-500k)'
              WHEN owners_midpoint <= 1500000 THEN '4. High (500k-2M)'
              ELSE '5. Very High (>2M)' END AS g, wilson_score AS v
  FROM catalog_snapshot WHERE wilson_score IS NOT NULL),
tier_groups AS (SELECT g, count(*) AS n, avg(v) AS m, coalesce(var_samp(v), 0) AS s2 FROM tier_values GROUP BY g),
tier_stats AS (
  SELECT count(*) AS k, sum(n) AS n_all, bool_and(n >= 2) AND count(*) >= 2 AS valid,
         sum(n * m) / sum(n) AS grand, sum((n - 1) * s2) AS ssw
  FROM tier_groups),
tier_ss AS (
  SELECT s.*, (SELECT sum(n * pow(m - s.grand, 2)) FROM tier_groups) AS ssb FROM tier_stats s),
tier_f AS (
  SELECT *, CASE WHEN ssw = 0 AND ssb > 0 THEN 'Infinity'::DOUBLE
                 ELSE (ssb / (k - 1)) / (ssw / (n_all - k)) END AS f_raw
  FROM tier_ss),
tier_beta_args AS (SELECT 1 AS key, CASE WHEN isinf(f_raw) THEN 0.0 ELSE (n_all - k) / ((n_all - k) + (k - 1) * f_raw) END AS x,
         (n_all - k) / 2.0 AS a, (k - 1) / 2.0 AS b FROM tier_f WHERE valid),
tier_beta_setup AS (
  SELECT key, x, a, b, x < (a + 1) / (a + b + 2) AS direct,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN a ELSE b END AS ca,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN b ELSE a END AS cb,
         CASE WHEN x < (a + 1) / (a + b + 2) THEN x ELSE 1 - x END AS cx
  FROM tier_beta_args WHERE x > 0 AND x < 1),
-- Lentz's continued fraction, 400 steps.
tier_beta_cf(key, m, c, d, h) AS (
  SELECT key, 0, 1.0::DOUBLE, 1.0 / (1 - (ca + cb) * cx / (ca + 1)), 1.0 / (1 - (ca + cb) * cx / (ca + 1))
  FROM tier_beta_setup
  UNION ALL
  SELECT f.key, f.m + 1,
         c2, d2, f.h * d1 * c1 * d2 * c2
  FROM (SELECT f.*, s.ca, s.cb, s.cx,
               (f.m + 1) * (s.cb - f.m - 1) * s.cx / ((s.ca - 1 + 2 * (f.m + 1)) * (s.ca + 2 * (f.m + 1))) AS aa1,
               -(s.ca + f.m + 1) * (s.ca + s.cb + f.m + 1) * s.cx
                 / ((s.ca + 2 * (f.m + 1)) * (s.ca + 1 + 2 * (f.m + 1))) AS aa2,
               1.0 / (1 + aa1 * f.d) AS d1, 1 + aa1 / f.c AS c1,
               1.0 / (1 + aa2 * d1) AS d2, 1 + aa2 / c1 AS c2
        FROM tier_beta_cf f JOIN tier_beta_setup s USING (key) WHERE f.m < 400) AS f),
tier_beta AS (
  SELECT a.key,
         CASE WHEN a.x <= 0 THEN 0.0 WHEN a.x >= 1 THEN 1.0
              WHEN s.direct THEN exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
              ELSE 1 - exp(lgamma(a.a + a.b) - lgamma(a.a) - lgamma(a.b) + a.a * ln(a.x) + a.b * ln(1 - a.x)) * f.h / s.ca
         END AS ibeta
  FROM tier_beta_args a LEFT JOIN tier_beta_setup s USING (key) LEFT JOIN tier_beta_cf f ON f.key = a.key AND f.m = 400),
tier AS (
  SELECT k::BIGINT AS k, n_all::BIGINT AS n,
         CASE WHEN valid THEN f_raw ELSE 0 END AS f,
         CASE WHEN valid THEN (SELECT ibeta FROM tier_beta) ELSE 1 END AS p,
         CASE WHEN NOT valid THEN 0 WHEN ssb + ssw = 0 THEN 0 ELSE ssb / (ssb + ssw) END AS eta_sq,
         valid
  FROM tier_f)
SELECT 1::INT AS position, 'Welch''s T-test' AS test, 'Free vs Paid' AS comparison, t AS statistic, p AS p_value,
       'Cohen''s d' AS effect_name, (SELECT d FROM cohen) AS effect_size, CASE WHEN t > 0 AND p < 0.05 THEN 'Paid games rated higher' WHEN t < 0 AND p < 0.05 THEN 'Free games rated higher'
            ELSE 'No significant difference' END AS interpretation
FROM welch
UNION ALL
SELECT 2, 'Pearson Correlation', 'Price vs Wilson Score', r, p, 'r^2', r2,
       CASE WHEN r IS NOT NULL AND p < 0.05
            THEN (CASE WHEN abs(r) < 0.1 THEN 'No correlation' WHEN abs(r) < 0.3 THEN 'Weak'
                       WHEN abs(r) < 0.5 THEN 'Moderate' ELSE 'Strong' END)
                 || ' ' || (CASE WHEN r < 0 THEN 'negative' ELSE 'positive' END) || ' correlation'
            ELSE 'No significant correlation' END
FROM pearson
UNION ALL
SELECT 3, 'One-way ANOVA (Price)', 'Price groups', f, p, 'eta^2', eta_sq,
       CASE WHEN valid AND p < 0.05 THEN 'Significant difference across groups' ELSE 'No significant difference' END
FROM band
UNION ALL
SELECT 4, 'One-way ANOVA (Popularity)', 'Popularity tiers', f, p, 'eta^2', eta_sq,
       CASE WHEN valid AND p < 0.05 THEN 'Significant difference across tiers' ELSE 'No significant difference' END
FROM tier
