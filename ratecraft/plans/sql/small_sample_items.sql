-- Raw items with fewer than 10 votes and their raw positive ratio.
WITH raw AS (SELECT DISTINCT * FROM raw_games)
SELECT appid, name, positive, negative,
       CASE WHEN positive + negative > 0 THEN positive / (positive + negative) END AS raw_ratio
FROM raw WHERE positive + negative < 10
