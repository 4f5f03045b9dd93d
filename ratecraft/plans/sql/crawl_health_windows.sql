-- Detail responses per UTC hour of fetch time by outcome: valid, throttled, server error, rejected.
WITH parsed AS (
  SELECT date_trunc('hour', fetched_at) AS window_start, status,
         json_extract(CASE WHEN json_valid(payload) THEN TRY_CAST(payload AS JSON) END,
                      '$."' || appid::VARCHAR || '"') AS e
  FROM detail_responses),
r AS (
  SELECT window_start, status,
         coalesce(status = 200 AND json_type(e) = 'OBJECT' AND json_type(e -> 'success') = 'BOOLEAN'
                  AND (e ->> 'success')::BOOLEAN AND json_type(e -> 'data') = 'OBJECT'
                  AND len(json_keys(e -> 'data')) > 0, false) AS ok
  FROM parsed)
SELECT window_start, count(*)::BIGINT AS responses,
       count_if(ok)::BIGINT AS valid,
       count_if(status = 429)::BIGINT AS throttled,
       count_if(status BETWEEN 500 AND 599)::BIGINT AS server_errors,
       count_if(status = 200 AND NOT ok)::BIGINT AS rejected
FROM r GROUP BY window_start
