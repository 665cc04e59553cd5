WITH km AS (
  SELECT duration AS t,
         product(1.0 - n_events / n_at_risk) OVER (ORDER BY duration
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM (SELECT duration, n_events,
               sum(n_events + n_censored) OVER (ORDER BY duration DESC
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_at_risk
        FROM (SELECT duration, count(*) FILTER (WHERE event_observed) AS n_events,
                     count(*) FILTER (WHERE NOT event_observed) AS n_censored FROM durations GROUP BY 1))
  WHERE n_events > 0
), grid AS (
  SELECT unnest(range(0, d + 1, greatest(1, d // 40))) AS t FROM (SELECT max(duration) AS d FROM durations)
)
SELECT grid.t::INT AS t, coalesce(km.s, 1.0) AS survival_prob
FROM grid ASOF LEFT JOIN km ON grid.t >= km.t
