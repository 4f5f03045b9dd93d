-- Gaussian kernel density of Wilson score per price band on a 200-point grid (Scott's bandwidth).
WITH v AS (SELECT price_group, wilson_score AS v FROM catalog_snapshot
           WHERE wilson_score IS NOT NULL AND price_group IS NOT NULL),
s AS (SELECT price_group, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi
      FROM v GROUP BY price_group HAVING count(*) >= 2 AND stddev_samp(v) > 0),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s),
g AS (SELECT h.price_group, k.k::INT AS k, h.bw, h.n,
             (h.lo - 3 * h.bw) + k.k * ((h.hi + 3 * h.bw) - (h.lo - 3 * h.bw)) / 199.0 AS x
      FROM h CROSS JOIN range(200) AS k(k))
SELECT g.price_group, g.k, g.x,
       sum(exp(-((g.x - v.v) ^ 2) / (2 * g.bw * g.bw))) / (g.n * g.bw * sqrt(2 * pi())) AS density,
       g.bw AS bandwidth
FROM g JOIN v USING (price_group)
GROUP BY g.price_group, g.k, g.x, g.bw, g.n
