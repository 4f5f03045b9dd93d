-- Mean Wilson score per price band with a 95% Student-t interval (max(n - 1, 1) degrees of freedom).
WITH RECURSIVE
g AS (
  SELECT price_group, count(name) AS games, count(*) AS n, avg(wilson_score) AS m, stddev_samp(wilson_score) AS s
  FROM catalog_snapshot WHERE price_group IS NOT NULL AND wilson_score IS NOT NULL GROUP BY price_group),
ok AS (SELECT count(*) >= 2 AND min(n) >= 2 AS valid FROM g),
tq_args AS (SELECT price_group AS key, greatest(n - 1, 1) / 2.0 AS a, 0.5 AS b, 1 - 0.95 AS target FROM g),
-- Bisection on x of I(x; a, b) = target; each bisection step runs 300 continued-fraction steps.
tq_iter(key, a, b, target, step, m, lo, hi, x, direct, ca, cb, cx, c, d, h) AS (
  SELECT key, a, b, target, 0, 0, 0.0::DOUBLE, 1.0::DOUBLE, 0.5::DOUBLE,
         0.5 < (a + 1) / (a + b + 2),
         CASE WHEN 0.5 < (a + 1) / (a + b + 2) THEN a ELSE b END,
         CASE WHEN 0.5 < (a + 1) / (a + b + 2) THEN b ELSE a END,
         0.5::DOUBLE, 1.0::DOUBLE,
         1.0 / (1 - (a + b) * 0.5 / (CASE WHEN 0.5 < (a + 1) / (a + b + 2) THEN a ELSE b END + 1)),
         1.0 / (1 - (a + b) * 0.5 / (CASE WHEN 0.5 < (a + 1) / (a + b + 2) THEN a ELSE b END + 1))
  FROM tq_args
  UNION ALL
  SELECT key, a, b, target,
         CASE WHEN m = 300 THEN step + 1 ELSE step END,
         CASE WHEN m = 300 THEN 0 ELSE m + 1 END,
         CASE WHEN m = 300 THEN new_lo ELSE lo END,
         CASE WHEN m = 300 THEN new_hi ELSE hi END,
         CASE WHEN m = 300 THEN new_x ELSE x END,
         CASE WHEN m = 300 THEN new_direct ELSE direct END,
         CASE WHEN m = 300 THEN new_ca ELSE ca END,
         CASE WHEN m = 300 THEN new_cb ELSE cb END,
         CASE WHEN m = 300 THEN new_cx ELSE cx END,
         CASE WHEN m = 300 THEN 1.0 ELSE c2 END,
         CASE WHEN m = 300 THEN new_d ELSE d2 END,
         CASE WHEN m = 300 THEN new_d ELSE h * d1 * c1 * d2 * c2 END
  FROM (
    SELECT *,
           (m + 1) * (cb - m - 1) * cx / ((ca - 1 + 2 * (m + 1)) * (ca + 2 * (m + 1))) AS aa1,
           -(ca + m + 1) * (ca + cb + m + 1) * cx / ((ca + 2 * (m + 1)) * (ca + 1 + 2 * (m + 1))) AS aa2,
           1.0 / (1 + aa1 * d) AS d1, 1 + aa1 / c AS c1,
           1.0 / (1 + aa2 * d1) AS d2, 1 + aa2 / c1 AS c2,
           exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * ln(x) + b * ln(1 - x)) AS bt,
           CASE WHEN direct THEN bt * h / ca ELSE 1 - bt * h / ca END AS ibeta,
           CASE WHEN ibeta < target THEN x ELSE lo END AS new_lo,
           CASE WHEN ibeta < target THEN hi ELSE x END AS new_hi,
           (new_lo + new_hi) / 2 AS new_x,
           new_x < (a + 1) / (a + b + 2) AS new_direct,
           CASE WHEN new_direct THEN a ELSE b END AS new_ca,
           CASE WHEN new_direct THEN b ELSE a END AS new_cb,
           CASE WHEN new_direct THEN new_x ELSE 1 - new_x END AS new_cx,
           1.0 / (1 - (new_ca + new_cb) * new_cx / (new_ca + 1)) AS new_d
    FROM tq_iter WHERE step < 55) AS t),
tq AS (SELECT key, x FROM tq_iter WHERE step = 55 AND m = 0)
SELECT g.price_group,
       CASE g.price_group WHEN 'Free' THEN 1 WHEN '<$10' THEN 2 WHEN '$10-30' THEN 3 WHEN '>$30' THEN 4 ELSE 5 END::INT AS band_order,
       g.games::BIGINT AS games, g.n::BIGINT AS n, g.m AS mean_wilson, g.s AS std_wilson,
       g.m - sqrt(greatest(g.n - 1, 1) * (1 - tq.x) / tq.x) * g.s / sqrt(g.n) AS ci_low,
       g.m + sqrt(greatest(g.n - 1, 1) * (1 - tq.x) / tq.x) * g.s / sqrt(g.n) AS ci_high
FROM g JOIN tq ON tq.key = g.price_group
WHERE (SELECT valid FROM ok)
