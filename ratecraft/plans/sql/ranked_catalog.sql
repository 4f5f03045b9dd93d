-- Full listing by Wilson score, best first; ties by id, then by vote total.
SELECT row_number() OVER (ORDER BY wilson_score DESC NULLS LAST, appid,
                                   positive_ratings + negative_ratings DESC)::BIGINT AS rank,
       appid, name, wilson_score, positive_ratings + negative_ratings AS total_ratings, price
FROM catalog_snapshot
