SELECT 'RETAIL-' || CAST(CAST(customer_no AS DECIMAL(20,0)) AS VARCHAR) AS customer_id,
       date_trunc('month', invoice_date)::DATE AS month,
       round_even(sum(quantity::DECIMAL(12,0) * price::DECIMAL(20,6)), 2)::DOUBLE AS mrr
FROM invoice_lines WHERE customer_no IS NOT NULL AND price > 0 GROUP BY 1, 2
