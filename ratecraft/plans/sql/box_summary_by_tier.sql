-- Box-plot figures of Wilson score per popularity tier of the owner midpoint.
WITH t AS (
  SELECT wilson_score AS v,
         CASE WHEN owners_min_known IS DISTINCT FROM TRUE OR owners_midpoint IS NULL THEN '1. Very Low (<20k)'
              WHEN owners_midpoint <= 75000 THEN '2. Low (20k-100k)'
              WHEN owners_midpoint <= 350000 THEN '3. Medium (100k-500k)'
              WHEN owners_midpoint <= 1500000 THEN '4. High (500k-2M)'
              ELSE '5. Very High (>2M)' END AS tier
  FROM catalog_snapshot WHERE wilson_score IS NOT NULL),
q AS (SELECT tier, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM t GROUP BY tier)
SELECT q.tier, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(t.v) FILTER (WHERE t.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(t.v) FILTER (WHERE t.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count_if(t.v < q.q1 - 1.5 * (q.q3 - q.q1) OR t.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN t USING (tier)
GROUP BY q.tier, q.n, q.q1, q.median, q.q3
