-- Thirty equal-width bins of ratio, price and Wilson score, each over its own range.
WITH long AS (
  SELECT 'rating_ratio' AS variable, rating_ratio AS v FROM catalog_snapshot WHERE rating_ratio IS NOT NULL
  UNION ALL SELECT 'price', price FROM catalog_snapshot WHERE price IS NOT NULL
  UNION ALL SELECT 'wilson_score', wilson_score FROM catalog_snapshot WHERE wilson_score IS NOT NULL),
b AS (SELECT variable, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 30.0 AS w FROM long GROUP BY variable),
c AS (SELECT l.variable, CASE WHEN b.w = 0 THEN 0 ELSE least(floor((l.v - b.lo) / b.w), 29) END::INT AS bin,
             count(*) AS cnt
      FROM long l JOIN b USING (variable) GROUP BY 1, 2)
SELECT b.variable, g.i::INT AS bin, b.lo + g.i * b.w AS bin_lo,
       CASE WHEN g.i = 29 THEN b.hi ELSE b.lo + (g.i + 1) * b.w END AS bin_hi,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM b CROSS JOIN range(30) AS g(i) LEFT JOIN c ON c.variable = b.variable AND c.bin = g.i
