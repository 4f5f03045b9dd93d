-- Raw rows surviving each curation filter, and the censored-owner rows among the survivors.
WITH raw AS (SELECT DISTINCT * FROM raw_games),
flags AS (
  SELECT coalesce(positive + negative > 100, false) AS votes_ok,
         coalesce(year(TRY_CAST(nullif(regexp_extract(release_date, '^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE))
                  BETWEEN 2022 AND 2026, false) AS period_ok,
         owners IS NOT DISTINCT FROM '0 .. 20,000' AS censored
  FROM raw),
steps AS (
  SELECT 1 AS step, 'raw' AS stage, count(*) AS rows FROM flags
  UNION ALL SELECT 2, 'votes_over_100', count_if(votes_ok) FROM flags
  UNION ALL SELECT 3, 'in_period', count_if(votes_ok AND period_ok) FROM flags
  UNION ALL SELECT 4, 'censored_owners', count_if(votes_ok AND period_ok AND censored) FROM flags)
SELECT step::INT AS step, stage, rows::BIGINT AS rows,
       100.0 * rows / first_value(rows) OVER (ORDER BY step) AS pct_of_raw,
       100.0 * rows / lag(rows) OVER (ORDER BY step) AS pct_of_previous
FROM steps
