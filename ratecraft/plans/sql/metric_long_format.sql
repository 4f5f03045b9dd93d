-- Ratio and Wilson score of every row in long form.
SELECT appid, 'rating_ratio' AS metric, rating_ratio AS score FROM catalog_snapshot
UNION ALL
SELECT appid, 'wilson_score' AS metric, wilson_score AS score FROM catalog_snapshot
