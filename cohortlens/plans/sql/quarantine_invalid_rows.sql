SELECT 'accounts' AS source_table, reason, customer_id, NULL::DATE AS month, n_rows FROM (
  SELECT customer_id, coalesce(r, 'repeated_copy') AS reason,
         CASE WHEN r IS NULL AND customer_id IS NOT NULL THEN count(*) - 1 ELSE count(*) END AS n_rows
  FROM (SELECT customer_id,
               CASE WHEN signup_date IS NULL THEN 'null_signup_date' WHEN cac < 0 THEN 'negative_cac' END AS r
        FROM accounts)
  GROUP BY customer_id, r)
WHERE n_rows > 0
UNION ALL
SELECT 'billing_months', reason, customer_id, month, sum(n)::BIGINT FROM (
  SELECT customer_id, month, CASE WHEN win THEN 'repeated_copy' ELSE 'superseded' END AS reason,
         CASE WHEN win THEN c - 1 ELSE c END AS n
  FROM (SELECT customer_id, date_trunc('month', billing_date)::DATE AS month, count(*) AS c,
               row_number() OVER (PARTITION BY customer_id, date_trunc('month', billing_date)
                                  ORDER BY loaded_at DESC, mrr IS NULL, mrr DESC, billing_date DESC) = 1 AS win
        FROM billing_months WHERE customer_id IS NOT NULL AND billing_date IS NOT NULL
        GROUP BY customer_id, billing_date, mrr, loaded_at))
WHERE n > 0 GROUP BY 1, 2, 3, 4
