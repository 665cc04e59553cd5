SELECT segment, payback_month::INT AS bin_start, count(*) AS n_runs FROM runs
WHERE payback_month IS NOT NULL GROUP BY 1, 2
