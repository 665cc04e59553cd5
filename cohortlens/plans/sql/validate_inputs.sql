SELECT * FROM (VALUES
  ('accounts', 'missing_columns', 0::BIGINT),
  ('accounts', 'null_customer_id', (SELECT count(*) FROM accounts WHERE customer_id IS NULL)),
  ('accounts', 'null_signup_date', (SELECT count(*) FROM accounts WHERE signup_date IS NULL)),
  ('accounts', 'negative_cac', (SELECT count(*) FROM accounts WHERE cac < 0)),
  ('accounts', 'duplicate_customer_id', (SELECT count(*) FROM (SELECT customer_id FROM accounts
      WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))),
  ('billing_months', 'missing_columns', 0::BIGINT),
  ('billing_months', 'null_customer_id', (SELECT count(*) FROM billing_months WHERE customer_id IS NULL)),
  ('billing_months', 'null_billing_date', (SELECT count(*) FROM billing_months WHERE billing_date IS NULL)),
  ('billing_months', 'duplicate_customer_month', (SELECT count(*) FROM (SELECT customer_id,
      date_trunc('month', billing_date) FROM billing_months WHERE customer_id IS NOT NULL AND billing_date IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) > 1)))
) AS t(table_name, rule, n_violations)
