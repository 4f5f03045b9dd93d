-- Box-plot figures of Wilson score per price band.
WITH v AS (SELECT price_group AS g, wilson_score AS v FROM catalog_snapshot
           WHERE wilson_score IS NOT NULL AND price_group IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY g)
SELECT q.g AS price_group, q.n::BIGINT AS n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count_if(v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN v USING (g) GROUP BY q.g, q.n, q.q1, q.median, q.q3
