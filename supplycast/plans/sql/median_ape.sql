-- Median APE per product over non-zero actuals.
WITH @scored
SELECT product, median(abs(p - y) / abs(y)) AS median_ape FROM scored WHERE y != 0 GROUP BY product
