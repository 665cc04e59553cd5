SELECT tenure_month, retention_pct, coverage, n_observed, n_active FROM (
  SELECT tenure_month, count(*) AS n_observed, count(*) FILTER (WHERE is_active) AS n_active,
         100.0 * n_active / n_observed AS retention_pct,
         n_observed / max(CASE WHEN tenure_month = 0 THEN count(*) END) OVER () AS coverage
  FROM panel GROUP BY tenure_month)
WHERE coverage >= 0.2
