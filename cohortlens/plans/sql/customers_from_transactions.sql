SELECT customer_id, min(month) AS signup_date,
       arg_min(country, (-n, country)) AS country, 'n/a' AS initial_plan
FROM (
  SELECT 'RETAIL-' || CAST(CAST(customer_no AS DECIMAL(20,0)) AS VARCHAR) AS customer_id,
         date_trunc('month', invoice_date)::DATE AS month, country,
         count(*) OVER (PARTITION BY customer_no, country) AS n
  FROM invoice_lines WHERE customer_no IS NOT NULL AND price > 0)
GROUP BY 1
