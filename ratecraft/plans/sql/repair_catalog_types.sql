-- Stored catalog with every indicator forced to 0/1 (null or below 1 gives 0) and is_free as a 0/1 flag.
SELECT appid, name, release_date, year, developer, publisher, price,
       CASE WHEN is_free IS NULL THEN NULL WHEN is_free <> 0 THEN 1 ELSE 0 END::BIGINT AS is_free,
       discount, price_group, positive_ratings, negative_ratings, rating_ratio, wilson_score,
       owners_min, owners_max, owners_midpoint, owners_min_known, ccu, genres,
       (CASE WHEN COLUMNS('^genre_') >= 1 THEN 1 ELSE 0 END)::BIGINT
FROM catalog_snapshot
