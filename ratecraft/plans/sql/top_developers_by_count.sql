-- The five developers with the most raw items (detail developer unless empty, else listing developer).
WITH raw AS (SELECT DISTINCT * FROM raw_games),
d AS (SELECT CASE WHEN developer_y IS NULL OR developer_y = '' THEN developer_x ELSE developer_y END AS developer FROM raw),
c AS (SELECT developer, count(*) AS games FROM d WHERE developer IS NOT NULL AND developer <> '' GROUP BY developer)
SELECT row_number() OVER (ORDER BY games DESC, developer)::INT AS rank, developer, games::BIGINT AS games
FROM c ORDER BY rank LIMIT 5
