-- Listing records joined with their latest valid detail, dated and kept for 2022-2026 releases.
WITH listing AS (
  WITH pages AS (
    SELECT DISTINCT page, payload::JSON AS doc
    FROM listing_pages
    WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
  keyed AS (
    SELECT page, unnest(json_keys(doc)) AS k, unnest(range(len(json_keys(doc))))::INT AS pos, doc
    FROM pages),
  records AS (
    SELECT page, pos,
           CASE WHEN regexp_full_match(k, '-?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS appid,
           json_extract(doc, '$."' || k || '"') AS rec
    FROM keyed),
  firsts AS (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY page, pos) AS rn
    FROM records WHERE appid IS NOT NULL)
  SELECT appid, page, pos,
         rec ->> 'name' AS name, rec ->> 'developer' AS developer, rec ->> 'publisher' AS publisher,
         CASE WHEN regexp_full_match(rec ->> 'positive', '-?[0-9]+') THEN TRY_CAST(rec ->> 'positive' AS BIGINT) END AS positive,
         CASE WHEN regexp_full_match(rec ->> 'negative', '-?[0-9]+') THEN TRY_CAST(rec ->> 'negative' AS BIGINT) END AS negative,
         rec ->> 'owners' AS owners, rec ->> 'price' AS price, rec ->> 'initialprice' AS initialprice,
         rec ->> 'discount' AS discount,
         CASE WHEN regexp_full_match(rec ->> 'ccu', '-?[0-9]+') THEN TRY_CAST(rec ->> 'ccu' AS BIGINT) END AS ccu,
         CASE WHEN regexp_full_match(rec ->> 'average_forever', '-?[0-9]+') THEN TRY_CAST(rec ->> 'average_forever' AS BIGINT) END AS average_forever,
         CASE WHEN regexp_full_match(rec ->> 'median_forever', '-?[0-9]+') THEN TRY_CAST(rec ->> 'median_forever' AS BIGINT) END AS median_forever
  FROM firsts WHERE rn = 1),
detail AS (
  WITH parsed AS (
    SELECT DISTINCT appid, fetched_at, status, payload
    FROM detail_responses
    WHERE status = 200 AND json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
  entries AS (
    SELECT appid, fetched_at, json_extract(payload::JSON, '$."' || appid::VARCHAR || '"') AS e
    FROM parsed),
  valid AS (
    SELECT appid, fetched_at, e -> 'data' AS d
    FROM entries
    WHERE json_type(e) = 'OBJECT' AND json_type(e -> 'success') = 'BOOLEAN' AND (e ->> 'success')::BOOLEAN
      AND json_type(e -> 'data') = 'OBJECT' AND len(json_keys(e -> 'data')) > 0),
  latest AS (
    SELECT *, row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC) AS rn FROM valid)
  SELECT appid, fetched_at,
         d ->> 'name' AS store_name,
         d -> 'release_date' ->> 'date' AS release_date_text,
         coalesce(CASE WHEN json_type(d -> 'genres') = 'ARRAY'
                       THEN json_extract_string(d, '$.genres[*].description') END, []::VARCHAR[]) AS genres,
         CASE WHEN json_type(d -> 'developers') = 'ARRAY' THEN json_extract_string(d, '$.developers[0]') END AS developer,
         CASE WHEN json_type(d -> 'publishers') = 'ARRAY' THEN json_extract_string(d, '$.publishers[0]') END AS publisher,
         TRY_CAST(d -> 'price_overview' ->> 'final' AS DOUBLE) / 100 AS store_price,
         coalesce(TRY_CAST(d ->> 'is_free' AS BOOLEAN), false) AS is_free
  FROM latest WHERE rn = 1),
joined AS (
  SELECT l.appid, l.name, l.developer AS developer_x, l.publisher AS publisher_x, l.positive, l.negative,
         l.owners, l.initialprice, l.discount, l.ccu,
         coalesce(d.store_price, TRY_CAST(l.price AS DOUBLE), 0) AS price,
         d.store_name,
         trim(regexp_replace(d.release_date_text, '\s+', ' ', 'g')) AS date_text,
         d.genres, d.developer AS developer_y, d.publisher AS publisher_y, d.is_free
  FROM listing AS l JOIN detail AS d USING (appid)
  WHERE l.appid >= 1500000),
dated AS (
  SELECT *,
         coalesce(CASE WHEN regexp_full_match(date_text, '[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}')
                       THEN try_strptime(date_text, '%d %b, %Y') END,
                  CASE WHEN regexp_full_match(date_text, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
                       THEN try_strptime(date_text, '%b %d, %Y') END,
                  CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       THEN try_strptime(date_text, '%Y-%m-%d') END)::DATE AS release_date
  FROM joined)
SELECT appid, name, developer_x, publisher_x, positive, negative, owners, initialprice, discount, ccu,
       price, store_name, release_date, year(release_date)::BIGINT AS year, genres,
       developer_y, publisher_y, is_free
FROM dated
WHERE year(release_date) BETWEEN 2022 AND 2026
