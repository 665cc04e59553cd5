WITH revenue AS (
SELECT 'RETAIL-' || CAST(CAST(customer_no AS DECIMAL(20,0)) AS VARCHAR) AS customer_id,
       date_trunc('month', invoice_date)::DATE AS month,
       round_even(sum(quantity::DECIMAL(12,0) * price::DECIMAL(20,6)), 2)::DOUBLE AS mrr
FROM invoice_lines WHERE customer_no IS NOT NULL AND price > 0 GROUP BY 1, 2
), silences AS (
  SELECT date_diff('month', month, coalesce(next_month, (SELECT max(month) FROM revenue))) - (next_month IS NOT NULL)::INT AS length,
         next_month IS NOT NULL AS returned
  FROM (SELECT month, lead(month) OVER (PARTITION BY customer_id ORDER BY month) AS next_month FROM revenue WHERE mrr <> 0)
), lengths AS (SELECT unnest(range(1, 1 + (SELECT max(length) FROM silences)))::INT AS silent_months)
SELECT silent_months, count(*) AS n_reached, count(*) FILTER (WHERE returned) AS n_returned_later,
       count(*) FILTER (WHERE returned AND length = silent_months) AS n_returned,
       count(*) FILTER (WHERE NOT returned AND length = silent_months) AS n_open,
       n_returned / nullif(n_reached - n_open, 0) AS return_rate
FROM lengths JOIN silences ON length >= silent_months GROUP BY 1
