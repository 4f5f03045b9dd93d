-- Case-insensitive regular-expression search over names.
SELECT appid, name, developer, wilson_score
FROM catalog_snapshot
WHERE regexp_matches(name, 'drift|ñandú|rocket\s+garden', 'i')
