WITH ends AS (
  SELECT segment, max(tenure_month) AS last_t, any_value(cac) AS c FROM payback_curve GROUP BY 1 HAVING any_value(cac) > 0
), pairs AS (
  SELECT a.segment AS segment_a, b.segment AS segment_b, least(a.last_t, b.last_t) AS reference_month,
         a.c AS cac_a, b.c AS cac_b
  FROM ends a JOIN ends b ON a.segment <> b.segment
)
SELECT p.segment_a, p.segment_b, p.reference_month::INT AS reference_month,
       ma.avg_cum_margin / p.cac_a AS ratio_a, mb.avg_cum_margin / p.cac_b AS ratio_b,
       mb.avg_cum_margin / p.cac_a - mb.avg_cum_margin / p.cac_b AS cac_effect,
       (ma.avg_cum_margin - mb.avg_cum_margin) / p.cac_a AS margin_effect,
       ma.avg_cum_margin / p.cac_a - mb.avg_cum_margin / p.cac_b AS total_gap
FROM pairs p
JOIN payback_curve ma ON ma.segment = p.segment_a AND ma.tenure_month = p.reference_month
JOIN payback_curve mb ON mb.segment = p.segment_b AND mb.tenure_month = p.reference_month
