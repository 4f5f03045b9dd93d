-- Ratio and score of every stored row with the logarithm of its votes.
SELECT appid, rating_ratio, wilson_score,
       CASE WHEN positive_ratings + negative_ratings > 0 THEN log10(positive_ratings + negative_ratings) END AS log_votes
FROM catalog_snapshot
