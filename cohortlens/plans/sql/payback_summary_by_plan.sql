WITH curve AS (
  SELECT * FROM (
    SELECT initial_plan, tenure_month, 0.75 * (sum(cum_mrr)::DOUBLE / count(*)) AS margin,
           count(*) / max(CASE WHEN tenure_month = 0 THEN count(*) END) OVER (PARTITION BY initial_plan) AS coverage
    FROM cum WHERE initial_plan IS NOT NULL GROUP BY 1, 2)
  WHERE coverage >= 0.2
), costs AS (SELECT initial_plan, avg(cac) AS cac FROM customers WHERE initial_plan IS NOT NULL GROUP BY 1)
SELECT initial_plan AS segment, round_even(cac, 2) AS avg_cac,
       min(CASE WHEN margin >= cac AND (cac > 0 OR margin > 0) THEN tenure_month END)::INT AS payback_month,
       coalesce(max(tenure_month), 0)::INT AS max_observed_tenure
FROM costs LEFT JOIN curve USING (initial_plan) GROUP BY initial_plan, cac
