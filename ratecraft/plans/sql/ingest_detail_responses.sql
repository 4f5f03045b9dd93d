-- Latest valid store-detail response per app id, reduced to the catalog's fields.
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
FROM latest WHERE rn = 1
