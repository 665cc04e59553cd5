SELECT segment, avg_cac, payback_month, max_observed_tenure FROM summary
