WITH clean AS (
  SELECT 'RETAIL-' || CAST(CAST(customer_no AS DECIMAL(20,0)) AS VARCHAR) AS customer_id,
         date_trunc('month', invoice_date)::DATE AS month
  FROM invoice_lines WHERE customer_no IS NOT NULL AND price > 0
), rev AS (SELECT customer_id, month FROM clean GROUP BY 1, 2),
per AS (SELECT customer_id, count(*) AS k FROM rev GROUP BY 1),
span AS (SELECT date_diff('month', min(month), max(month)) + 1 AS s FROM clean)
SELECT (SELECT count(*) FROM invoice_lines) AS n_raw_transaction_rows,
       (SELECT count(*) FROM invoice_lines WHERE customer_no IS NULL) AS n_rows_dropped_no_customer_id,
       (SELECT count(*) FROM per) AS n_customers,
       (SELECT count(*) FROM rev) AS n_events,
       (SELECT median(k)::DOUBLE FROM per) AS median_active_months_per_customer,
       (SELECT count(*) FILTER (WHERE k < s) / count(*) FROM per, span) AS share_customers_below_full_span
