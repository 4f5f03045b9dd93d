-- Sorted values offered by the year, developer and tag filters.
SELECT 'year' AS domain, year::VARCHAR AS value, row_number() OVER (ORDER BY year)::INT AS ordinal
FROM (SELECT DISTINCT year FROM catalog_snapshot WHERE year IS NOT NULL)
UNION ALL
SELECT 'developer', developer, row_number() OVER (ORDER BY developer)::INT
FROM (SELECT DISTINCT developer FROM catalog_snapshot WHERE developer IS NOT NULL)
UNION ALL
SELECT 'tag', tag, row_number() OVER (ORDER BY tag)::INT
FROM (SELECT DISTINCT unnest(genres) AS tag FROM catalog_snapshot) WHERE tag IS NOT NULL
