-- Null counts of raw-table columns that have nulls, most missing first.
WITH raw AS (SELECT DISTINCT * FROM raw_games),
counts AS (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM raw) ON COLUMNS(*)
           INTO NAME column_name VALUE null_count)
SELECT column_name, null_count::BIGINT AS null_count,
       100.0 * null_count / (SELECT count(*) FROM raw) AS null_pct,
       row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS rank
FROM counts WHERE null_count > 0
