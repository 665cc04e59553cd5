SELECT count(DISTINCT customer_id) AS n_customers, count(DISTINCT cohort_month) AS n_cohorts, avg(cac) AS avg_cac,
       (SELECT max(month) FROM panel) AS data_through
FROM customers
