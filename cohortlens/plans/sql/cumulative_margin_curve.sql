SELECT segment, tenure_month, avg_cum_margin, n_observed, coverage FROM margin_curve
