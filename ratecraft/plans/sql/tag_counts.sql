-- Items per tag indicator, ranked, tags without items included.
WITH c AS (UNPIVOT (SELECT count_if(COLUMNS('^genre_') = 1) FROM catalog_snapshot) ON COLUMNS(*)
           INTO NAME col VALUE items)
SELECT substr(col, 7) AS tag, items::BIGINT AS items,
       row_number() OVER (ORDER BY items DESC, substr(col, 7))::INT AS rank
FROM c
