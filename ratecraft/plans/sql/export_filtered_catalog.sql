-- Home-page export with no filter selected: every row in the nine display columns.
SELECT name, price, price_group, rating_ratio, wilson_score, year, developer, genres,
       positive_ratings + negative_ratings AS total_ratings
FROM catalog_snapshot
