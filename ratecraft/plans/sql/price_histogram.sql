-- Forty equal-width price bins between the smallest and largest price; the last bin holds the maximum.
WITH p AS (SELECT price FROM catalog_snapshot WHERE price IS NOT NULL),
     b AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 40.0 AS w FROM p),
     c AS (SELECT CASE WHEN b.w = 0 THEN 0 ELSE least(floor((p.price - b.lo) / b.w), 39) END::INT AS bin,
                  count(*) AS cnt
           FROM p CROSS JOIN b GROUP BY 1)
SELECT g.i::INT AS bin,
       b.lo + g.i * b.w AS bin_lo,
       b.lo + (g.i + 1) * b.w AS bin_hi,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM range(40) AS g(i) CROSS JOIN b LEFT JOIN c ON c.bin = g.i
