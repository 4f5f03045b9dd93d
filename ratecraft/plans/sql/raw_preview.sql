-- The three distinct raw rows with the smallest ids, unchanged.
SELECT DISTINCT * FROM raw_games ORDER BY appid LIMIT 3
