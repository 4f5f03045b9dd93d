-- Per column: Spark type name, non-null count, null share and exact distinct count.
WITH types AS (
  SELECT column_name,
         CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean'
                          WHEN 'VARCHAR[]' THEN 'array<string>' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                          ELSE lower(column_type) END AS data_type
  FROM (DESCRIBE catalog_snapshot)),
non_null AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM catalog_snapshot) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
distinct_values AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM catalog_snapshot) ON COLUMNS(*)
                    INTO NAME column_name VALUE distinct_count)
SELECT t.column_name, t.data_type, n.non_null::BIGINT AS non_null,
       100.0 * ((SELECT count(*) FROM catalog_snapshot) - n.non_null) / (SELECT count(*) FROM catalog_snapshot) AS null_pct,
       d.distinct_count::BIGINT AS distinct_count
FROM types t JOIN non_null n USING (column_name) JOIN distinct_values d USING (column_name)
