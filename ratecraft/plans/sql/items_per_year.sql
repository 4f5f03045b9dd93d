-- Catalog items per release year.
SELECT year, count(*)::BIGINT AS games FROM catalog_snapshot WHERE year IS NOT NULL GROUP BY year
