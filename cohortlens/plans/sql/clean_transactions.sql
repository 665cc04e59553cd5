SELECT 'RETAIL-' || CAST(CAST(customer_no AS DECIMAL(20,0)) AS VARCHAR) AS customer_id, invoice, stock_code,
       description, quantity, price, quantity * price AS revenue, invoice_date,
       date_trunc('month', invoice_date)::DATE AS month, country, source_batch
FROM invoice_lines WHERE customer_no IS NOT NULL AND price > 0
