SELECT acquisition_channel AS segment, duration, count(*) FILTER (WHERE event_observed) AS n_events,
       count(*) FILTER (WHERE NOT event_observed) AS n_censored
FROM durations WHERE acquisition_channel IS NOT NULL GROUP BY 1, 2
