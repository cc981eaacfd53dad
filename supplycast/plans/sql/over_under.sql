-- Count and median relative error of over- and under-forecasts per product.
WITH @scored
SELECT product, CASE WHEN p > y THEN 'over' ELSE 'under' END AS direction, count(*) AS n_rows,
       median((p - y) / y) FILTER (WHERE y != 0) AS median_rel_error
FROM scored WHERE p != y GROUP BY 1, 2
