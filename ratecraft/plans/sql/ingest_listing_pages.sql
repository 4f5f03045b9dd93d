-- One row per listed app id: the record with the smallest (page, position in the page).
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
FROM firsts WHERE rn = 1
