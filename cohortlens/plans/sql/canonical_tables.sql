-- Canonical customers, merged revenue events and the subscription panel, over the raw views.
customers AS (
  SELECT DISTINCT ON (customer_id)
    customer_id,
    date_trunc('month', signup_date)::DATE AS signup_date,
    date_trunc('month', signup_date)::DATE AS cohort_month,
    regexp_replace(acquisition_channel, '^\s+|\s+$', '', 'g') AS acquisition_channel,
    regexp_replace(initial_plan, '^\s+|\s+$', '', 'g') AS initial_plan,
    cac, country, payment_method
  FROM accounts
  WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL AND NOT coalesce(cac < 0, false)
  ORDER BY customer_id, signup_date, acquisition_channel, initial_plan, cac, country, payment_method
),
events AS (
  SELECT customer_id, date_trunc('month', billing_date)::DATE AS month, mrr, loaded_at
  FROM billing_months
  WHERE customer_id IS NOT NULL AND billing_date IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, date_trunc('month', billing_date)
    ORDER BY loaded_at DESC, mrr IS NULL, mrr DESC, billing_date DESC) = 1
),
bounds AS (SELECT max(month) AS last_month FROM events),
grid AS (
  SELECT c.*, m.month::DATE AS month, date_diff('month', c.cohort_month, m.month::DATE)::INT AS tenure_month
  FROM customers c, bounds b,
       LATERAL (SELECT unnest(range(c.cohort_month, b.last_month + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS month) m
  WHERE c.cohort_month <= b.last_month
),
panel AS (
  SELECT g.customer_id, g.cohort_month, g.month, g.tenure_month, coalesce(e.mrr, 0.0) AS mrr,
         coalesce(e.mrr, 0.0) > 0 AS is_active,
         CASE WHEN coalesce(e.mrr, 0.0) > 0 THEN 'active' ELSE 'churned' END AS activity_state,
         g.acquisition_channel, g.initial_plan, g.cac, g.country, g.payment_method
  FROM grid g LEFT JOIN events e ON e.customer_id = g.customer_id AND e.month = g.month
),
durations AS (
  SELECT customer_id, acquisition_channel,
         CASE WHEN arg_max(is_active, tenure_month) THEN max(tenure_month) + 1
              ELSE min(CASE WHEN NOT is_active THEN tenure_month END) END::INT AS duration,
         NOT arg_max(is_active, tenure_month) AS event_observed
  FROM panel GROUP BY customer_id, acquisition_channel
),
cum AS (
  SELECT *, sum(mrr::DECIMAL(20,6)) OVER (PARTITION BY customer_id ORDER BY tenure_month
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_mrr
  FROM panel
),
seg_cac AS (
  SELECT acquisition_channel AS segment, avg(cac) AS cac FROM customers
  WHERE acquisition_channel IS NOT NULL GROUP BY 1
),
margin_base AS (
  SELECT segment, tenure_month, avg_cum_revenue, n_observed, coverage FROM (
    SELECT acquisition_channel AS segment, tenure_month, count(*) AS n_observed,
           sum(cum_mrr)::DOUBLE / count(*) AS avg_cum_revenue,
           count(*) / max(CASE WHEN tenure_month = 0 THEN count(*) END) OVER (PARTITION BY acquisition_channel)
             AS coverage
    FROM cum WHERE acquisition_channel IS NOT NULL GROUP BY 1, 2)
  WHERE coverage >= 0.2
),
margin_curve AS (
  SELECT segment, tenure_month, 0.75 * avg_cum_revenue AS avg_cum_margin, n_observed, coverage FROM margin_base
),
payback_curve AS (
  SELECT m.*, s.cac, CASE WHEN s.cac <> 0 THEN m.avg_cum_margin / s.cac END AS payback_ratio
  FROM margin_curve m LEFT JOIN seg_cac s USING (segment)
),
arpa AS (
  SELECT acquisition_channel AS segment, avg(mrr::DECIMAL(20,6))::DOUBLE AS arpa FROM panel
  WHERE is_active AND acquisition_channel IS NOT NULL GROUP BY 1
),
fitconf AS (
  SELECT acquisition_channel AS segment, count(*) AS n_customers,
         count(*) FILTER (WHERE NOT event_observed) / count(*) AS censored_share,
         CASE WHEN count(*) < 30 OR censored_share > 0.7 THEN 'low_confidence' ELSE 'ok' END AS fit_confidence
  FROM durations WHERE acquisition_channel IS NOT NULL GROUP BY 1
),
runs AS (
  SELECT c.segment, s.scenario_id,
         min(CASE WHEN c.cac IS NOT NULL AND CASE WHEN c.cac * (1 + s.cac_shock) = 0
                    THEN greatest(0.0, c.avg_cum_margin + s.retention_shift / 100.0 * c.tenure_month * a.arpa * 0.75) > 0
                    ELSE greatest(0.0, c.avg_cum_margin + s.retention_shift / 100.0 * c.tenure_month * a.arpa * 0.75)
                         >= c.cac * (1 + s.cac_shock) END
                  THEN c.tenure_month END)::INT AS payback_month
  FROM payback_curve c JOIN arpa a USING (segment) CROSS JOIN what_if_scenarios s
  WHERE a.arpa IS NOT NULL GROUP BY 1, 2
),
sensitivity AS (
  SELECT k.segment, k.n_customers, st.pct AS pct_sims_reached_payback, st.med AS median_payback_month,
         st.p10 AS p10_payback_month, st.p90 AS p90_payback_month,
         coalesce(f.fit_confidence, 'low_confidence') AS fit_confidence
  FROM (SELECT acquisition_channel AS segment, count(*) AS n_customers FROM customers
        WHERE acquisition_channel IS NOT NULL GROUP BY 1) k
  LEFT JOIN (SELECT segment, round_even(count(payback_month) / count(*), 3) AS pct,
                    quantile_cont(payback_month, 0.5) AS med, quantile_cont(payback_month, 0.1) AS p10,
                    quantile_cont(payback_month, 0.9) AS p90 FROM runs GROUP BY 1) st USING (segment)
  LEFT JOIN fitconf f USING (segment)
),
summary AS (
  SELECT s.segment, round_even(s.cac, 2) AS avg_cac, s.cac,
         CASE WHEN s.cac IS NOT NULL THEN min(CASE WHEN (s.cac = 0 AND p.avg_cum_margin > 0)
                                                   OR (s.cac <> 0 AND p.avg_cum_margin >= s.cac)
                                              THEN p.tenure_month END) END::INT AS payback_month,
         coalesce(max(p.tenure_month), 0)::INT AS max_observed_tenure
  FROM seg_cac s LEFT JOIN payback_curve p USING (segment)
  GROUP BY s.segment, s.cac
),
blended AS (
  SELECT *, coalesce(bool_or(mrr <> 0) OVER (PARTITION BY customer_id ORDER BY tenure_month
                                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), false) AS is_active_b
  FROM panel
)
