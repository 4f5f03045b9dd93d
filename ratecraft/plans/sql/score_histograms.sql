-- Fifty equal-width bins of the raw ratio and of the Wilson score, each over its own range.
WITH long AS (
  SELECT 'rating_ratio' AS metric, rating_ratio AS v FROM catalog_snapshot WHERE rating_ratio IS NOT NULL
  UNION ALL SELECT 'wilson_score', wilson_score FROM catalog_snapshot WHERE wilson_score IS NOT NULL),
b AS (SELECT metric, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50.0 AS w FROM long GROUP BY metric),
c AS (SELECT l.metric, CASE WHEN b.w = 0 THEN 0 ELSE least(floor((l.v - b.lo) / b.w), 49) END::INT AS bin,
             count(*) AS cnt
      FROM long l JOIN b USING (metric) GROUP BY 1, 2)
SELECT b.metric, g.i::INT AS bin, b.lo + g.i * b.w AS bin_lo,
       CASE WHEN g.i = 49 THEN b.hi ELSE b.lo + (g.i + 1) * b.w END AS bin_hi,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM b CROSS JOIN range(50) AS g(i) LEFT JOIN c ON c.metric = b.metric AND c.bin = g.i
