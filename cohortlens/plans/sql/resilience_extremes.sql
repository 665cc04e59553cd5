SELECT arg_min(segment, (-pct_sims_reached_payback, segment)) AS most_resilient,
       max(pct_sims_reached_payback) AS resilient_share,
       arg_min(segment, (pct_sims_reached_payback, segment)) AS most_fragile,
       min(pct_sims_reached_payback) AS fragile_share
FROM sensitivity WHERE pct_sims_reached_payback IS NOT NULL
HAVING count(*) >= 2 AND max(pct_sims_reached_payback) > min(pct_sims_reached_payback)
