SELECT customer_id, acquisition_channel,
       CASE WHEN arg_max(is_active_b, tenure_month) THEN max(tenure_month) + 1
            ELSE min(CASE WHEN NOT is_active_b THEN tenure_month END) END::INT AS duration,
       NOT arg_max(is_active_b, tenure_month) AS event_observed
FROM blended GROUP BY customer_id, acquisition_channel
