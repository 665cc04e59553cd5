SELECT param_id, t::INT AS t,
       product(CASE WHEN t = 0 THEN 1.0 ELSE (alpha + t - 1.0) / (alpha + beta + t - 1.0) END)
         OVER (PARTITION BY param_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival_prob
FROM survival_params,
     LATERAL (SELECT unnest(range(0, least(240, 3 * greatest(observed_tenure, 1)) + 1)) AS t)
WHERE model = 'shifted-beta-geometric' AND alpha > 0 AND beta > 0
