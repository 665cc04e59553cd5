SELECT account_code AS customer_id,
       (DATE '2024-01-01' - to_months(tenure) + to_months(k))::DATE AS month,
       round_even(monthly_charges, 2) AS mrr
FROM account_snapshots,
     LATERAL (SELECT unnest(range(0, CASE WHEN churn = 'No' THEN tenure + 1 ELSE greatest(tenure, 1) END)) AS k)
