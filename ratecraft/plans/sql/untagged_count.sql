-- Items without any tag, counted by indicators (nulls as 0) and by the tag list.
SELECT count(*)::BIGINT AS rows,
       count_if(list_sum(list_transform(list_value(*COLUMNS('^genre_')), lambda x: coalesce(x, 0))) = 0)::BIGINT
           AS untagged_by_indicators,
       count_if(len(genres) = 0)::BIGINT AS untagged_by_genres
FROM catalog_snapshot
