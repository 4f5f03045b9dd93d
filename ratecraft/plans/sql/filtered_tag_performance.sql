-- Tag ranking on the slice of 2024-2025 releases priced 0 to 30.
WITH members AS (
  UNPIVOT (SELECT wilson_score, rating_ratio, price, positive_ratings + negative_ratings AS w, COLUMNS('^genre_')
           FROM catalog_snapshot WHERE year IN (2024, 2025) AND price BETWEEN 0 AND 30)
  ON COLUMNS('^genre_') INTO NAME col VALUE flag),
per_tag AS (
  SELECT substr(col, 7) AS tag, count(*)::BIGINT AS games, avg(wilson_score) AS avg_wilson,
         CASE WHEN sum(w) <> 0 THEN sum(wilson_score * w) / sum(w) END AS weighted_wilson,
         CASE WHEN sum(w) <> 0 THEN sum(rating_ratio * w) / sum(w) END AS weighted_ratio,
         avg(price) AS avg_price
  FROM members WHERE flag = 1 GROUP BY col HAVING count(*) >= 30)
SELECT *, row_number() OVER (ORDER BY weighted_wilson DESC NULLS LAST, tag)::INT AS rank FROM per_tag
