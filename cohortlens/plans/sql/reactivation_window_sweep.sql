SELECT window_months::INT AS window_months, tenure_month, retention_pct, coverage, n_observed, n_active FROM (
  SELECT w AS window_months, tenure_month, count(*) AS n_observed,
         count(*) FILTER (WHERE last_tx IS NOT NULL AND tenure_month - last_tx < w) AS n_active,
         100.0 * n_active / n_observed AS retention_pct,
         n_observed / max(CASE WHEN tenure_month = 0 THEN count(*) END) OVER (PARTITION BY w) AS coverage
  FROM (SELECT tenure_month,
               max(CASE WHEN mrr <> 0 THEN tenure_month END) OVER (
                 PARTITION BY customer_id ORDER BY tenure_month
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_tx
        FROM panel) p, range(1, 7) AS r(w)
  GROUP BY w, tenure_month)
WHERE coverage >= 0.2
