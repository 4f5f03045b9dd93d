-- Gap between the raw positive ratio and the Wilson lower bound.
SELECT count(*)::BIGINT AS n,
       max(abs(rating_ratio - wilson_score)) AS max_gap,
       avg(abs(rating_ratio - wilson_score)) AS mean_gap,
       CASE WHEN count(*) < 2 OR var_pop(rating_ratio) = 0 OR var_pop(wilson_score) = 0 THEN NULL
            ELSE corr(rating_ratio, wilson_score) END AS r
FROM catalog_snapshot
WHERE rating_ratio IS NOT NULL AND wilson_score IS NOT NULL
