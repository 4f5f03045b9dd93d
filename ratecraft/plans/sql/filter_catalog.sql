-- Dashboard slice: years 2023-2024, price 5..30, any of the tags indie, roguelike, space_opera;
-- space_opera has no indicator column, so it is ignored.
SELECT appid, name, year, price, developer, wilson_score, genres
FROM catalog_snapshot
WHERE year IN (2023, 2024) AND price BETWEEN 5 AND 30
  AND (genre_indie = 1 OR genre_roguelike = 1)
