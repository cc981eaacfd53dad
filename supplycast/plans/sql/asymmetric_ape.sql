-- Median APE with under-predictions scaled by 0.2.
WITH @scored
SELECT product, median(abs(CASE WHEN p < y THEN 0.2 * p ELSE p END - y) / abs(y)) AS asymmetric_ape
FROM scored WHERE y != 0 GROUP BY product
