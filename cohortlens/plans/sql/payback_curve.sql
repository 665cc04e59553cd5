SELECT segment, tenure_month, avg_cum_margin, n_observed, coverage, cac, payback_ratio FROM payback_curve
