SELECT strftime(cohort_month, '%Y-%m') AS cohort_month, tenure_month,
       CASE WHEN base <> 0 THEN 100.0 * gross::DOUBLE / base::DOUBLE END AS grr_pct,
       CASE WHEN base <> 0 THEN 100.0 * net::DOUBLE / base::DOUBLE END AS nrr_pct
FROM (
  SELECT cohort_month, tenure_month, sum(mrr::DECIMAL(20,6)) AS net,
         sum(least(mrr::DECIMAL(20,6), mrr_0::DECIMAL(20,6))) AS gross,
         max(CASE WHEN tenure_month = 0 THEN sum(mrr::DECIMAL(20,6)) END) OVER (PARTITION BY cohort_month) AS base
  FROM (SELECT *, first_value(mrr) OVER (PARTITION BY customer_id ORDER BY tenure_month) AS mrr_0 FROM panel)
  GROUP BY 1, 2)
