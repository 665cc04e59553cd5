SELECT acquisition_channel AS segment, count(*) AS n_customers,
       count(*) FILTER (WHERE NOT event_observed) / count(*) AS censored_share,
       CASE WHEN count(*) < 30 OR censored_share > 0.7 THEN 'low_confidence' ELSE 'ok' END AS fit_confidence
FROM durations WHERE acquisition_channel IS NOT NULL GROUP BY 1
