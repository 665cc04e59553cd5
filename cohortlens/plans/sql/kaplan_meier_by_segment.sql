SELECT segment, duration::INT AS t,
       product(1.0 - n_events / n_at_risk) OVER (PARTITION BY segment ORDER BY duration
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival_prob,
       n_at_risk, n_events
FROM (
  SELECT segment, duration, n_events,
         sum(n_events + n_censored) OVER (PARTITION BY segment ORDER BY duration DESC
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_at_risk
  FROM (SELECT acquisition_channel AS segment, duration, count(*) FILTER (WHERE event_observed) AS n_events,
               count(*) FILTER (WHERE NOT event_observed) AS n_censored
        FROM durations WHERE acquisition_channel IS NOT NULL GROUP BY 1, 2))
WHERE n_events > 0
