-- R2, RMSE and median APE before and from 2022-01-01.
WITH @scored, s AS (SELECT *, CASE WHEN date < DATE '2022-01-01' THEN 'train' ELSE 'val' END AS split FROM scored)
SELECT split, count(*) AS n,
       CASE WHEN var_pop(y) * count(*) != 0 THEN 1 - sum((p - y) * (p - y)) / (var_pop(y) * count(*)) END AS r2,
       sqrt(avg((p - y) * (p - y))) AS rmse,
       median(abs(p - y) / abs(y)) FILTER (WHERE y != 0) AS median_ape
FROM s GROUP BY split
