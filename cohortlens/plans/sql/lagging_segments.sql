WITH ranked AS (
  SELECT segment, payback_month, avg_cac,
         row_number() OVER (ORDER BY payback_month ASC NULLS LAST, segment) AS rank FROM summary
), ends AS (
  SELECT p.segment, max(p.tenure_month) AS last_t, any_value(r.avg_cac) AS c
  FROM payback_curve p JOIN ranked r USING (segment) GROUP BY 1 HAVING any_value(r.avg_cac) > 0
), pairs AS (
  SELECT a.segment AS leader, b.segment, lg.payback_month, least(a.last_t, b.last_t) AS reference_month,
         a.c AS cac_a, b.c AS cac_b
  FROM ends a JOIN ranked l ON l.segment = a.segment AND l.rank = 1
  JOIN ends b ON b.segment <> a.segment
  JOIN ranked lg ON lg.segment = b.segment AND lg.rank <> 1 AND (lg.payback_month IS NULL OR lg.payback_month > 20)
)
SELECT p.segment, p.leader, p.payback_month, p.reference_month::INT AS reference_month,
       ma.avg_cum_margin / p.cac_a - mb.avg_cum_margin / p.cac_b AS total_gap,
       mb.avg_cum_margin / p.cac_a - mb.avg_cum_margin / p.cac_b AS cac_effect,
       (ma.avg_cum_margin - mb.avg_cum_margin) / p.cac_a AS margin_effect,
       CASE WHEN abs(mb.avg_cum_margin / p.cac_a - mb.avg_cum_margin / p.cac_b)
                 > abs((ma.avg_cum_margin - mb.avg_cum_margin) / p.cac_a)
            THEN 'CAC' ELSE 'retention/margin' END AS driver
FROM pairs p
JOIN payback_curve ma ON ma.segment = p.leader AND ma.tenure_month = p.reference_month
JOIN payback_curve mb ON mb.segment = p.segment AND mb.tenure_month = p.reference_month
