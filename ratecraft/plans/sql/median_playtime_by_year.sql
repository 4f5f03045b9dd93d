-- Mean median playtime per release year; identical raw rows count once.
SELECT year(released)::BIGINT AS year, count(*) AS items, avg(median_forever) AS mean_median_forever
FROM (SELECT DISTINCT *, TRY_CAST(regexp_extract(release_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS released FROM raw_games)
WHERE released IS NOT NULL
GROUP BY year(released)
