-- As oversample with one 0.9 quantile threshold per product.
WITH @ledger, thr AS (SELECT product, quantile_cont(dispensed, 0.9) AS t FROM clean_ledger GROUP BY product)
SELECT org_unit, product, date, dispensed, 0 AS copy FROM clean_ledger
UNION ALL
SELECT l.org_unit, l.product, l.date, l.dispensed, 1 AS copy FROM clean_ledger l JOIN thr USING (product) WHERE l.dispensed >= thr.t
