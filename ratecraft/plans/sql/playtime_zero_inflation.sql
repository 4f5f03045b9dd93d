-- Mean lifetime playtime and share of zero playtime per release year, plus an overall row.
WITH raw AS (SELECT DISTINCT * FROM raw_games)
SELECT year, false AS is_total, count(*)::BIGINT AS rows, avg(average_forever) AS mean_average_forever,
       100.0 * count_if(average_forever = 0) / count(*) AS zero_pct
FROM raw WHERE year IS NOT NULL GROUP BY year
UNION ALL
SELECT NULL, true, count(*)::BIGINT, avg(average_forever), 100.0 * count_if(average_forever = 0) / count(*)
FROM raw
