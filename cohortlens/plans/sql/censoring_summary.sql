SELECT count(*) AS n_customers, count(*) FILTER (WHERE event_observed) AS n_observed_churn,
       1.0 - n_observed_churn / n_customers AS censored_share
FROM durations
