-- Box-plot figures of curated prices, each capped at 200.
WITH v AS (SELECT CASE WHEN price > 200 THEN 200.0 ELSE price END AS v FROM catalog_snapshot WHERE price IS NOT NULL),
q AS (SELECT  count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v )
SELECT  q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count_if(v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q CROSS JOIN v GROUP BY q.n, q.q1, q.median, q.q3
