WITH long AS (
  SELECT 'acquisition_channel' AS col, acquisition_channel AS val, tenure_month, cum_mrr FROM cum
  UNION ALL SELECT 'initial_plan', initial_plan, tenure_month, cum_mrr FROM cum
  UNION ALL SELECT 'country', country, tenure_month, cum_mrr FROM cum
  UNION ALL SELECT 'payment_method', payment_method, tenure_month, cum_mrr FROM cum
), curve AS (
  SELECT * FROM (
    SELECT col, val, tenure_month, 0.75 * (sum(cum_mrr)::DOUBLE / count(*)) AS m,
           count(*) / max(CASE WHEN tenure_month = 0 THEN count(*) END) OVER (PARTITION BY col, val) AS coverage
    FROM long WHERE val IS NOT NULL GROUP BY 1, 2, 3)
  WHERE coverage >= 0.2
), cacs AS (
  SELECT col, val, avg(cac) AS cac FROM (
    SELECT 'acquisition_channel' AS col, acquisition_channel AS val, cac FROM customers
    UNION ALL SELECT 'initial_plan', initial_plan, cac FROM customers
    UNION ALL SELECT 'country', country, cac FROM customers
    UNION ALL SELECT 'payment_method', payment_method, cac FROM customers)
  WHERE val IS NOT NULL GROUP BY 1, 2
)
SELECT k.col AS segment_column, k.val AS segment_value, round_even(k.cac, 2) AS avg_cac,
       CASE WHEN k.cac IS NOT NULL THEN min(CASE WHEN (k.cac = 0 AND u.m > 0) OR (k.cac <> 0 AND u.m >= k.cac)
                                            THEN u.tenure_month END) END::INT AS payback_month,
       coalesce(max(u.tenure_month), 0)::INT AS max_observed_tenure
FROM cacs k LEFT JOIN curve u ON u.col = k.col AND u.val = k.val
GROUP BY k.col, k.val, k.cac
