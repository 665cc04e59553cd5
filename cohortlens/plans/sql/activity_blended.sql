SELECT customer_id, cohort_month, month, tenure_month, mrr,
       coalesce(bool_or(mrr <> 0) OVER w, false) AS is_active,
       CASE WHEN mrr <> 0 THEN 'active' WHEN coalesce(bool_or(mrr <> 0) OVER w, false) THEN 'dormant'
            ELSE 'churned' END AS activity_state,
       acquisition_channel, initial_plan, cac, country, payment_method
FROM panel
WINDOW w AS (PARTITION BY customer_id ORDER BY tenure_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
