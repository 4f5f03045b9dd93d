-- Score and price per price band in business order.
SELECT price_group,
       CASE price_group WHEN 'Free' THEN 1 WHEN '<$10' THEN 2 WHEN '$10-30' THEN 3 WHEN '>$30' THEN 4 ELSE 5 END::INT AS band_order,
       count(name)::BIGINT AS games, avg(rating_ratio) AS avg_ratio, avg(wilson_score) AS avg_wilson,
       stddev_samp(wilson_score) AS std_wilson, avg(price) AS avg_price
FROM catalog_snapshot WHERE price_group IS NOT NULL GROUP BY price_group
