SELECT m.gm AS gross_margin, s.segment, round_even(s.cac, 2) AS avg_cac,
       CASE WHEN s.cac IS NOT NULL THEN min(CASE WHEN (s.cac = 0 AND m.gm * c.avg_cum_revenue > 0)
                                                 OR (s.cac <> 0 AND m.gm * c.avg_cum_revenue >= s.cac)
                                            THEN c.tenure_month END) END::INT AS payback_month,
       coalesce(max(c.tenure_month), 0)::INT AS max_observed_tenure
FROM seg_cac s
CROSS JOIN (SELECT unnest([0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]::DOUBLE[]) AS gm) m
LEFT JOIN margin_base c USING (segment)
GROUP BY m.gm, s.segment, s.cac
