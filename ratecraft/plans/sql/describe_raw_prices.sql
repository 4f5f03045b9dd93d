-- Raw price and list price described side by side (identical raw rows once; junk list prices excluded).
WITH raw AS (SELECT DISTINCT * FROM raw_games),
long AS (
  UNPIVOT (SELECT price::DOUBLE AS price,
                  CASE WHEN regexp_full_match(trim(initialprice), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                       THEN TRY_CAST(trim(initialprice) AS DOUBLE) END AS initialprice
           FROM raw)
  ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name
