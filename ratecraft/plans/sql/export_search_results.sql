-- Search-page export: names matching 'nocturne' in any case, any developer, all columns.
SELECT * FROM catalog_snapshot WHERE regexp_matches(name, 'nocturne', 'i')
