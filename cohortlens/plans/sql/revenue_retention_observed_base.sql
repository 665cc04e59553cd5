SELECT acquisition_channel AS segment, tenure_month,
       CASE WHEN sum(mrr_0::DECIMAL(20,6)) <> 0
            THEN 100.0 * sum(least(mrr::DECIMAL(20,6), mrr_0::DECIMAL(20,6)))::DOUBLE
                 / sum(mrr_0::DECIMAL(20,6))::DOUBLE END AS grr_pct,
       CASE WHEN sum(mrr_0::DECIMAL(20,6)) <> 0
            THEN 100.0 * sum(mrr::DECIMAL(20,6))::DOUBLE / sum(mrr_0::DECIMAL(20,6))::DOUBLE END AS nrr_pct
FROM (SELECT *, first_value(mrr) OVER (PARTITION BY customer_id ORDER BY tenure_month) AS mrr_0 FROM panel)
WHERE acquisition_channel IS NOT NULL
GROUP BY 1, 2
