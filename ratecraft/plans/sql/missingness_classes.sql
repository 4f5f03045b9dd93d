-- Catalog columns with nulls, their null share and declared missingness mechanism.
WITH counts AS (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM catalog_snapshot) ON COLUMNS(*)
                INTO NAME column_name VALUE null_count)
SELECT column_name, null_count::BIGINT AS null_count,
       100.0 * null_count / (SELECT count(*) FROM catalog_snapshot) AS null_pct,
       CASE WHEN column_name IN ('owners_min', 'owners_midpoint') THEN 'MNAR' ELSE 'MCAR' END AS mechanism
FROM counts WHERE null_count > 0
