SELECT e.customer_id, e.month, e.mrr,
       CASE WHEN c.customer_id IS NULL THEN 'orphan' ELSE 'pre_signup' END AS reason
FROM events e LEFT JOIN customers c USING (customer_id)
WHERE c.customer_id IS NULL OR e.month < c.cohort_month
