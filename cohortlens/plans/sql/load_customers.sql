SELECT customer_id, signup_date, cohort_month, acquisition_channel, initial_plan, cac, country, payment_method
FROM customers
