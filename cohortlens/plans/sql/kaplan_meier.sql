SELECT duration::INT AS t,
       product(1.0 - n_events / n_at_risk) OVER (ORDER BY duration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS survival_prob,
       n_at_risk, n_events
FROM (
  SELECT duration, n_events,
         sum(n_events + n_censored) OVER (ORDER BY duration DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS n_at_risk
  FROM (SELECT duration, count(*) FILTER (WHERE event_observed) AS n_events,
               count(*) FILTER (WHERE NOT event_observed) AS n_censored FROM durations GROUP BY 1))
WHERE n_events > 0
