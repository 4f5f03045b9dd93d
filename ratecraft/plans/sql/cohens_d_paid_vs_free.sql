-- Cohen's d of Wilson score, paid minus free, over the pooled sample deviation.
WITH g AS (
  SELECT count_if(is_free = 0) AS n_paid, count_if(is_free = 1) AS n_free,
         avg(wilson_score) FILTER (WHERE is_free = 0) AS m_paid, avg(wilson_score) FILTER (WHERE is_free = 1) AS m_free,
         var_samp(wilson_score) FILTER (WHERE is_free = 0) AS v_paid, var_samp(wilson_score) FILTER (WHERE is_free = 1) AS v_free
  FROM catalog_snapshot WHERE wilson_score IS NOT NULL),
s AS (
  SELECT *, n_paid >= 30 AND n_free >= 30 AS valid,
         sqrt(((n_paid - 1) * v_paid + (n_free - 1) * v_free) / (n_paid + n_free - 2)) AS pooled
  FROM g),
d AS (SELECT *, CASE WHEN NOT valid OR pooled = 0 THEN 0 ELSE (m_paid - m_free) / pooled END AS d FROM s)
SELECT d, pooled AS pooled_std,
       CASE WHEN NOT valid THEN 'N/A' WHEN abs(d) < 0.5 THEN 'SMALL' WHEN abs(d) < 0.8 THEN 'MEDIUM' ELSE 'LARGE' END AS label
FROM d
