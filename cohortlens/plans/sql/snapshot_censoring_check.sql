SELECT count(*) AS n_accounts, count(*) FILTER (WHERE churn = 'No') / count(*) AS not_churned_share,
       count(*) FILTER (WHERE churn = 'No' OR tenure = 0) / count(*) AS censored_share,
       count(*) FILTER (WHERE tenure = 0 AND churn IS DISTINCT FROM 'No') AS n_tenure0_churned
FROM account_snapshots
