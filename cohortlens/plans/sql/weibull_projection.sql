SELECT param_id, t::INT AS t, exp(-pow(t / scale_lambda, shape_k)) AS survival_prob
FROM survival_params,
     LATERAL (SELECT unnest(range(0, least(240, 3 * greatest(observed_tenure, 1)) + 1)) AS t)
WHERE model = 'weibull' AND shape_k > 0 AND scale_lambda > 0
