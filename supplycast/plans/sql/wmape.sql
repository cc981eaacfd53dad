-- Weighted absolute percentage error per product.
WITH @scored
SELECT product, CASE WHEN sum(y) != 0 THEN sum(abs(y - p)) / sum(y) END AS wmape FROM scored GROUP BY product
