-- Welch's t-test of Wilson score, paid minus free items, with a two-sided p-value.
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
  FROM welch_stats)
SELECT *, CASE WHEN t > 0 AND p < 0.05 THEN 'Paid games rated higher' WHEN t < 0 AND p < 0.05 THEN 'Free games rated higher'
            ELSE 'No significant difference' END AS verdict FROM welch
