WITH feed AS (
  SELECT customer_id, date_trunc('month', billing_date)::DATE AS month, mrr, loaded_at, billing_date FROM billing_months
), months AS (
  SELECT month, unnest(range(0, 1 + greatest(0, date_diff('month', month,
           (SELECT max(loaded_at) FROM billing_months)::DATE))))::INT AS months_later
  FROM (SELECT DISTINCT month FROM feed)
), states AS (
  SELECT m.month, m.months_later, f.customer_id, f.mrr
  FROM months m JOIN feed f ON f.month = m.month AND f.loaded_at < m.month + to_months(m.months_later + 1)
  QUALIFY row_number() OVER (PARTITION BY m.month, m.months_later, f.customer_id
                             ORDER BY f.loaded_at DESC, f.mrr IS NULL, f.mrr DESC, f.billing_date DESC) = 1
)
SELECT m.month, m.months_later, coalesce(sum(s.mrr::DECIMAL(20,6)), 0)::DOUBLE AS reported_mrr,
       count(s.customer_id) AS n_customers
FROM months m LEFT JOIN states s USING (month, months_later) GROUP BY 1, 2
