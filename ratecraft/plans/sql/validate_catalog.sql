-- The catalog rule suite: offending rows per rule over all rows, PASS when none.
WITH rows AS MATERIALIZED (SELECT row_number() OVER () AS rid, *, list_value(*COLUMNS('^genre_')) AS indicator_values
                           FROM catalog_snapshot),
flags AS (
  UNPIVOT (SELECT rid, COLUMNS('^genre_') FROM rows) ON COLUMNS('^genre_') INTO NAME col VALUE flag),
set_on AS (SELECT rid, list(substr(col, 7) ORDER BY substr(col, 7)) AS tags FROM flags WHERE flag = 1 GROUP BY rid),
named AS (
  SELECT rid, coalesce(list_sort(list_distinct(list_filter(
           list_transform(genres, lambda g: trim(regexp_replace(lower(g), '[^a-z0-9]+', '_', 'g'), '_')),
           lambda k: k IS NOT NULL AND k <> ''))), []) AS tags
  FROM rows),
tag_check AS (
  SELECT count_if(coalesce(s.tags, []) <> n.tags) AS bad FROM named n LEFT JOIN set_on s USING (rid)),
counts AS (
  SELECT count(*) - count(DISTINCT appid) AS unique_appid,
         count_if(appid IS NULL OR name IS NULL) AS id_name_present,
         count_if(price IS NULL OR price < 0) AS price_non_negative,
         count_if(rating_ratio IS NULL OR rating_ratio NOT BETWEEN 0 AND 1) AS ratio_in_range,
         count_if(wilson_score IS NULL OR wilson_score NOT BETWEEN 0 AND 1) AS score_in_range,
         count_if(year IS NULL OR year NOT BETWEEN 2022 AND 2026) AS year_in_window,
         count_if(positive_ratings + negative_ratings IS NULL OR positive_ratings + negative_ratings < 100) AS min_votes,
         count_if(year <> year(release_date)) AS year_matches_date,
         count_if(is_free = 1 AND price > 0) AS free_zero_price,
         count_if(is_free = 0 AND price = 0) AS paid_positive_price,
         count_if(NOT owners_min_known AND owners_min IS NOT NULL) AS censored_bound_null,
         count_if(owners_min > owners_max) AS min_le_max,
         count_if(owners_midpoint <> floor((owners_min + owners_max) / 2)) AS midpoint_consistent,
         count_if(discount NOT BETWEEN 0 AND 100) AS discount_range,
         count_if(price_group IS NULL OR price_group NOT IN ('Free', '<$10', '$10-30', '>$30')) AS band_domain,
         count_if(length(name) > 255) AS name_length,
         count_if(NOT coalesce(list_bool_and(list_transform(indicator_values,
                                                              lambda x: coalesce(x IN (0, 1), false))), true)) AS indicators_binary,
         (SELECT bad FROM tag_check) AS indicators_match_tags
  FROM rows),
long AS (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE violations)
SELECT rule, violations::BIGINT AS violations, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM long
