-- Standard error summary per product.
WITH @scored
SELECT product, count(*) AS n, avg(abs(p - y)) AS mae, median(abs(p - y)) AS median_ae,
       avg((p - y) * (p - y)) AS mse, sqrt(avg((p - y) * (p - y))) AS rmse,
       CASE WHEN var_pop(y) * count(*) != 0 THEN 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2,
       median(abs(p - y) / abs(y)) FILTER (WHERE y != 0) AS median_ape,
       avg(abs(p - y) / abs(y)) FILTER (WHERE y != 0) AS mean_ape,
       CASE WHEN sum(y) != 0 THEN sum(abs(p - y)) / sum(y) END AS wmape
FROM scored GROUP BY product
