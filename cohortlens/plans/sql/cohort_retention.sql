SELECT strftime(cohort_month, '%Y-%m') AS cohort_month, tenure_month, count(*) FILTER (WHERE is_active) AS n_active,
       max(CASE WHEN tenure_month = 0 THEN count(*) END) OVER (PARTITION BY cohort_month) AS cohort_size,
       100.0 * n_active / cohort_size AS retention_pct
FROM panel GROUP BY cohort_month, tenure_month
