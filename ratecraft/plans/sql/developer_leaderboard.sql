-- Top 20 developers with at least three items by vote-weighted Wilson score.
WITH d AS (
  SELECT developer, count(*)::BIGINT AS games,
         CASE WHEN sum(positive_ratings + negative_ratings) <> 0
              THEN sum(wilson_score * (positive_ratings + negative_ratings)) / sum(positive_ratings + negative_ratings) END AS weighted_wilson,
         CASE WHEN sum(positive_ratings + negative_ratings) <> 0
              THEN sum(rating_ratio * (positive_ratings + negative_ratings)) / sum(positive_ratings + negative_ratings) END AS weighted_ratio,
         avg(price) AS avg_price
  FROM catalog_snapshot WHERE developer IS NOT NULL GROUP BY developer HAVING count(*) >= 3)
SELECT row_number() OVER (ORDER BY weighted_wilson DESC NULLS LAST, developer)::INT AS rank, developer, games,
       weighted_wilson, weighted_ratio, avg_price
FROM d ORDER BY rank LIMIT 20
