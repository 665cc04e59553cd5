SELECT month, coalesce(lag(closing) OVER (ORDER BY month), 0)::DOUBLE AS opening_mrr,
       fresh::DOUBLE AS new_mrr, returned::DOUBLE AS reactivated_mrr, risen::DOUBLE AS expansion_mrr,
       fallen::DOUBLE AS contraction_mrr, lost::DOUBLE AS churned_mrr, closing::DOUBLE AS closing_mrr
FROM (
  SELECT p.month, sum(r) AS closing,
         sum(CASE WHEN r > 0 AND p.month = f.first_paid THEN r ELSE 0 END) AS fresh,
         sum(CASE WHEN r > 0 AND was = 0 AND p.month > f.first_paid THEN r ELSE 0 END) AS returned,
         sum(CASE WHEN was > 0 AND r > was THEN r - was ELSE 0 END) AS risen,
         sum(CASE WHEN r > 0 AND r < was THEN was - r ELSE 0 END) AS fallen,
         sum(CASE WHEN r = 0 THEN was ELSE 0 END) AS lost
  FROM (SELECT customer_id, month, greatest(mrr, 0)::DECIMAL(20,6) AS r,
               coalesce(lag(greatest(mrr, 0)) OVER (PARTITION BY customer_id ORDER BY month), 0)::DECIMAL(20,6) AS was
        FROM panel) p
  LEFT JOIN (SELECT customer_id, min(month) AS first_paid FROM panel WHERE mrr > 0 GROUP BY 1) f USING (customer_id)
  GROUP BY 1)
