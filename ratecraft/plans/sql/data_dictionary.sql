-- The code book, one row per indicator in place of genre_*, with each column's observed profile.
WITH profiled AS (SELECT *, positive_ratings + negative_ratings AS total_ratings FROM catalog_snapshot),
non_null AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM profiled) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
distinct_values AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM profiled) ON COLUMNS(*)
                    INTO NAME column_name VALUE distinct_count),
entries AS (
  SELECT column_name, dtype, source, storage, description, rule FROM data_contract WHERE column_name <> 'genre_*'
  UNION ALL
  SELECT c.column_name, d.dtype, d.source, d.storage, d.description, d.rule
  FROM (DESCRIBE catalog_snapshot) c CROSS JOIN data_contract d
  WHERE d.column_name = 'genre_*' AND c.column_name LIKE 'genre\_%' ESCAPE '\')
SELECT e.column_name, e.dtype, e.source, e.storage, e.description, e.rule,
       n.non_null::BIGINT AS non_null,
       100.0 * ((SELECT count(*) FROM profiled) - n.non_null) / (SELECT count(*) FROM profiled) AS null_pct,
       dv.distinct_count::BIGINT AS distinct_count
FROM entries e LEFT JOIN non_null n USING (column_name) LEFT JOIN distinct_values dv USING (column_name)
