-- Items carrying each pair of tags (lower triangle with the diagonal, zero cells included).
WITH long AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, COLUMNS('^genre_') FROM catalog_snapshot)
  ON COLUMNS('^genre_') INTO NAME col VALUE flag),
carried AS (SELECT rid, substr(col, 7) AS tag FROM long WHERE flag = 1),
tag_list AS (SELECT column_name AS col FROM (DESCRIBE catalog_snapshot) WHERE column_name LIKE 'genre\_%' ESCAPE '\'),
grid AS (SELECT substr(a.col, 7) AS tag_a, substr(b.col, 7) AS tag_b FROM tag_list a, tag_list b
         WHERE substr(a.col, 7) >= substr(b.col, 7)),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS items
          FROM carried a JOIN carried b ON a.rid = b.rid AND a.tag >= b.tag GROUP BY 1, 2)
SELECT grid.tag_a, grid.tag_b, coalesce(pairs.items, 0)::BIGINT AS items
FROM grid LEFT JOIN pairs USING (tag_a, tag_b)
