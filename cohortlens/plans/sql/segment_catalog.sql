SELECT segment_column, segment_value, count(*) AS n_customers FROM (
  SELECT 'acquisition_channel' AS segment_column, acquisition_channel AS segment_value FROM customers
  UNION ALL SELECT 'initial_plan', initial_plan FROM customers
  UNION ALL SELECT 'country', country FROM customers
  UNION ALL SELECT 'payment_method', payment_method FROM customers)
WHERE segment_value IS NOT NULL GROUP BY 1, 2
