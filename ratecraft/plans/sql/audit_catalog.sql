-- Code-book and business-logic findings with counts and the smallest offending ids.
WITH cols AS (
  SELECT column_name,
         CASE WHEN column_name LIKE 'genre\_%' ESCAPE '\' THEN 'genre_*' ELSE column_name END AS doc_key,
         CASE WHEN column_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT') THEN 'int64'
              WHEN column_type IN ('DOUBLE', 'FLOAT') THEN 'float64'
              WHEN column_type = 'VARCHAR' THEN 'string'
              WHEN column_type = 'DATE' THEN 'date'
              WHEN column_type = 'BOOLEAN' THEN 'bool'
              WHEN column_type LIKE '%[]' THEN 'list' ELSE lower(column_type) END AS family
  FROM (DESCRIBE catalog_snapshot)),
schema_findings AS (
  SELECT 'schema' AS category, 'type:' || c.column_name AS check_name, 1 AS count, NULL AS sample
  FROM cols c JOIN data_contract d ON d.column_name = c.doc_key WHERE c.family <> d.dtype
  UNION ALL
  SELECT 'schema', 'undocumented:' || c.column_name, 1, NULL
  FROM cols c WHERE c.doc_key NOT IN (SELECT column_name FROM data_contract)
  UNION ALL
  SELECT 'schema', 'missing:' || d.column_name, 1, NULL
  FROM data_contract d WHERE d.storage = 'stored' AND d.column_name NOT IN (SELECT doc_key FROM cols)),
checks AS (
  SELECT appid,
         is_free = 1 AND price > 0 AS free_but_priced,
         is_free = 0 AND price = 0 AS paid_but_zero,
         positive_ratings + negative_ratings < 100 AS votes_below_100,
         year NOT BETWEEN 2022 AND 2026 AS year_out_of_range,
         owners_min > owners_max AS min_above_max,
         owners_midpoint <> floor((owners_min + owners_max) / 2) AS midpoint_mismatch,
         list_bool_or(list_transform(indicator_values, lambda x: x NOT IN (0, 1))) AS bad_indicator
  FROM (SELECT *, list_value(*COLUMNS('^genre_')) AS indicator_values FROM catalog_snapshot)),
long AS (UNPIVOT checks ON COLUMNS(* EXCLUDE (appid)) INTO NAME check_name VALUE hit),
logic_findings AS (
  SELECT 'logic' AS category, check_name, count(*) AS count,
         to_json(list_slice(list_sort(list(DISTINCT appid)), 1,
                            CASE WHEN check_name = 'bad_indicator' THEN 2 ELSE 3 END))::VARCHAR AS sample
  FROM long WHERE hit GROUP BY check_name),
findings AS (SELECT * FROM schema_findings UNION ALL SELECT * FROM logic_findings)
SELECT category, check_name, count::BIGINT AS count, sample::VARCHAR AS sample FROM findings
UNION ALL
SELECT 'none', 'all_passed', 0, NULL WHERE NOT EXISTS (SELECT 1 FROM findings)
