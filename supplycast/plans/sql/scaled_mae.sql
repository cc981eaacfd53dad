-- Mean absolute error over mean actual per product.
WITH @scored
SELECT product, CASE WHEN avg(y) != 0 THEN avg(abs(p - y)) / avg(y) END AS scaled_mae FROM scored GROUP BY product
