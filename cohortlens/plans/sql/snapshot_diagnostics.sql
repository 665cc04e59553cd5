SELECT count(*) AS n_customers,
       sum(CASE WHEN churn = 'No' THEN tenure + 1 ELSE greatest(tenure, 1) END) AS n_events,
       count(*) FILTER (WHERE churn = 'Yes') / count(*) AS churn_rate,
       min(tenure)::INT AS tenure_min, max(tenure)::INT AS tenure_max,
       count(*) FILTER (WHERE tenure = 0) AS single_month_cohort_customers,
       round_even(median(CASE WHEN tenure > 0 AND TRY_CAST(trim(total_charges) AS DOUBLE) IS NOT NULL
                              THEN abs(tenure * monthly_charges - TRY_CAST(trim(total_charges) AS DOUBLE))
                                   / greatest(TRY_CAST(trim(total_charges) AS DOUBLE), 1.0) END), 4)
         AS constant_mrr_median_pct_error
FROM account_snapshots
