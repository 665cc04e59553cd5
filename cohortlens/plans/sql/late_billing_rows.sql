SELECT date_trunc('month', billing_date)::DATE AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at > date_trunc('month', billing_date) + INTERVAL 1 MONTH + INTERVAL 30 DAY) AS n_late,
       n_late / n_rows AS late_share
FROM billing_months WHERE billing_date IS NOT NULL GROUP BY 1
