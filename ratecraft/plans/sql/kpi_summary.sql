-- Headline figures of the catalog; zeros on empty input.
SELECT count(*)::BIGINT AS games, coalesce(avg(price), 0) AS avg_price, coalesce(avg(wilson_score), 0) AS avg_wilson,
       coalesce(sum(positive_ratings + negative_ratings), 0)::BIGINT AS total_votes
FROM catalog_snapshot
