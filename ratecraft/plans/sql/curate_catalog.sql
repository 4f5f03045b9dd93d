-- Curated catalog rows (core columns) from the stored raw table; rows whose list price is not a
-- number are quarantined and left out.
WITH raw AS (SELECT DISTINCT * FROM raw_games),
typed AS (
  SELECT appid, name, positive, negative, owners, ccu,
         CASE WHEN developer_y IS NULL OR developer_y = '' THEN developer_x ELSE developer_y END AS developer,
         CASE WHEN publisher_y IS NULL OR publisher_y = '' THEN publisher_x ELSE publisher_y END AS publisher,
         CASE WHEN regexp_full_match(trim(initialprice), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   THEN TRY_CAST(trim(initialprice) AS DOUBLE) / 100 END AS price,
         CASE WHEN regexp_full_match(trim(discount), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      AND TRY_CAST(trim(discount) AS DOUBLE) = floor(TRY_CAST(trim(discount) AS DOUBLE))
                   THEN TRY_CAST(TRY_CAST(trim(discount) AS DOUBLE) AS BIGINT) END AS discount,
         TRY_CAST(nullif(regexp_extract(release_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS release_date,
         CASE WHEN regexp_full_match(genres, '\[\s*((''[^'']*''|"[^"]*")\s*(,\s*(''[^'']*''|"[^"]*")\s*)*)?\]')
              THEN list_transform(regexp_extract_all(genres, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2])
              ELSE []::VARCHAR[] END AS genres
  FROM raw),
kept AS (
  SELECT *, year(release_date)::BIGINT AS year FROM typed
  WHERE positive + negative > 100 AND year(release_date) BETWEEN 2022 AND 2026 AND price IS NOT NULL)
SELECT appid, name, release_date, year, developer, publisher, price,
       CASE WHEN price = 0 THEN 1 ELSE 0 END::BIGINT AS is_free,
       discount,
       CASE WHEN price <= 0 THEN 'Free' WHEN price <= 10 THEN '<$10' WHEN price <= 30 THEN '$10-30'
            WHEN price IS NOT NULL THEN '>$30' END AS price_group,
       positive AS positive_ratings, negative AS negative_ratings,
       positive / (positive + negative) AS rating_ratio,
       greatest(0.0, least(1.0,
         (p + 1.96 * 1.96 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4 * n * n)))
         / (1 + 1.96 * 1.96 / n))) AS wilson_score,
       CASE WHEN owners = '0 .. 20,000' THEN NULL ELSE owners_lo END AS owners_min,
       owners_hi AS owners_max,
       floor((CASE WHEN owners = '0 .. 20,000' THEN NULL ELSE owners_lo END + owners_hi) / 2)::BIGINT AS owners_midpoint,
       owners IS DISTINCT FROM '0 .. 20,000' AS owners_min_known,
       ccu, genres
FROM (
  SELECT *, positive::DOUBLE / (positive + negative) AS p, (positive + negative)::DOUBLE AS n,
         CASE WHEN regexp_full_match(owners, '\s*[0-9][0-9,]*\s*[.][.]\s*[0-9][0-9,]*\s*')
              THEN TRY_CAST(replace(regexp_extract(owners, '^\s*([0-9][0-9,]*)', 1), ',', '') AS BIGINT) END AS owners_lo,
         CASE WHEN regexp_full_match(owners, '\s*[0-9][0-9,]*\s*[.][.]\s*[0-9][0-9,]*\s*')
              THEN TRY_CAST(replace(regexp_extract(owners, '([0-9][0-9,]*)\s*$', 1), ',', '') AS BIGINT) END AS owners_hi
  FROM kept)
