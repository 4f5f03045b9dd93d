-- Filter bounds of price, year, Wilson score and vote total.
SELECT 'price' AS column_name, min(price)::DOUBLE AS min, max(price)::DOUBLE AS max FROM catalog_snapshot
UNION ALL SELECT 'year', min(year)::DOUBLE, max(year)::DOUBLE FROM catalog_snapshot
UNION ALL SELECT 'wilson_score', min(wilson_score)::DOUBLE, max(wilson_score)::DOUBLE FROM catalog_snapshot
UNION ALL SELECT 'total_ratings', min(positive_ratings + negative_ratings)::DOUBLE,
                 max(positive_ratings + negative_ratings)::DOUBLE FROM catalog_snapshot
