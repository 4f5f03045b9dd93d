-- Treemap cells: top 30 developers by weighted score, labels cut to 30 characters, equal labels merged.
WITH d AS (
  SELECT developer, count(*) AS games,
         CASE WHEN sum(positive_ratings + negative_ratings) <> 0
              THEN sum(wilson_score * (positive_ratings + negative_ratings)) / sum(positive_ratings + negative_ratings) END AS weighted_wilson
  FROM catalog_snapshot WHERE developer IS NOT NULL GROUP BY developer HAVING count(*) >= 3),
top AS (SELECT * FROM d ORDER BY weighted_wilson DESC NULLS LAST, developer LIMIT 30)
SELECT left(developer, 30) AS label, sum(games)::BIGINT AS games,
       sum(games * weighted_wilson) / sum(games) AS weighted_wilson
FROM top GROUP BY left(developer, 30)
