-- Column order, forbidden names and type families of the stored catalog against its code book.
WITH cols AS (
  SELECT row_number() OVER () AS pos, column_name, column_type FROM (DESCRIBE catalog_snapshot)),
expected AS (
  SELECT row_number() OVER (ORDER BY grp, ord, name) AS pos, name FROM (
    SELECT 0 AS grp, ordinality AS ord, unnest AS name
    FROM unnest(['appid', 'name', 'release_date', 'year', 'developer', 'publisher', 'price', 'is_free', 'discount',
                 'price_group', 'positive_ratings', 'negative_ratings', 'rating_ratio', 'wilson_score', 'owners_min',
                 'owners_max', 'owners_midpoint', 'owners_min_known', 'ccu', 'genres']) WITH ORDINALITY
    UNION ALL
    SELECT 1, 0, column_name FROM cols WHERE column_name LIKE 'genre\_%' ESCAPE '\')),
order_bad AS (
  SELECT coalesce(string_agg(c.column_name, ',' ORDER BY c.pos), '') AS details
  FROM cols c LEFT JOIN expected e USING (pos) WHERE e.name IS DISTINCT FROM c.column_name),
forbidden_bad AS (
  SELECT coalesce(string_agg(column_name, ',' ORDER BY pos), '') AS details FROM cols
  WHERE column_name IN ('developer_x', 'developer_y', 'publisher_x', 'publisher_y', 'score_rank', 'userscore',
                        'store_name', 'store_price', 'initialprice', 'total_ratings')
     OR lower(column_name) LIKE '%playtime%' OR lower(column_name) LIKE '%median%' OR lower(column_name) LIKE '%average%'),
types_bad AS (
  SELECT coalesce(string_agg(c.column_name, ',' ORDER BY c.pos), '') AS details
  FROM cols c JOIN data_contract d
    ON d.column_name = CASE WHEN c.column_name LIKE 'genre\_%' ESCAPE '\' THEN 'genre_*' ELSE c.column_name END
  WHERE d.dtype <> CASE WHEN c.column_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT') THEN 'int64'
                        WHEN c.column_type IN ('DOUBLE', 'FLOAT') THEN 'float64'
                        WHEN c.column_type = 'VARCHAR' THEN 'string' WHEN c.column_type = 'DATE' THEN 'date'
                        WHEN c.column_type = 'BOOLEAN' THEN 'bool' WHEN c.column_type LIKE '%[]' THEN 'list'
                        ELSE lower(c.column_type) END)
SELECT 'column_order' AS check_name, CASE WHEN details = '' THEN 'PASS' ELSE 'FAIL' END AS result, details FROM order_bad
UNION ALL SELECT 'forbidden_absent', CASE WHEN details = '' THEN 'PASS' ELSE 'FAIL' END, details FROM forbidden_bad
UNION ALL SELECT 'types_match', CASE WHEN details = '' THEN 'PASS' ELSE 'FAIL' END, details FROM types_bad
