-- Bias-corrected skewness and excess kurtosis of score, price, vote total and ratio.
WITH long AS (
  UNPIVOT (SELECT wilson_score, price, (positive_ratings + negative_ratings)::DOUBLE AS total_ratings, rating_ratio
           FROM catalog_snapshot)
  ON COLUMNS(*) INTO NAME variable VALUE x),
m AS (SELECT variable, count(x) AS n, avg(x) AS mean FROM long GROUP BY variable),
c AS (SELECT l.variable, m.n, avg(pow(l.x - m.mean, 2)) AS m2, avg(pow(l.x - m.mean, 3)) AS m3, avg(pow(l.x - m.mean, 4)) AS m4
      FROM long l JOIN m USING (variable) WHERE l.x IS NOT NULL GROUP BY l.variable, m.n)
SELECT variable, n::BIGINT AS n,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE (m3 / pow(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0.0
            ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM c
