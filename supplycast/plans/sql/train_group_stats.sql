-- Statistics from months before the default cutoff, inner-joined to all rows.
WITH @ledger, train AS (
    SELECT s.* FROM series s, default_cutoff c WHERE s.date < c.cutoff
), per_product AS (
    SELECT product, avg(value) AS product_mean FROM train GROUP BY product
), per_series AS (
    SELECT org_unit, product, avg(value) AS series_mean, stddev_samp(value) AS series_std, count(value) AS series_count
    FROM train GROUP BY org_unit, product
)
SELECT s.org_unit, s.product, s.date, p.product_mean, q.series_mean, q.series_std, q.series_count
FROM series s JOIN per_series q USING (org_unit, product) LEFT JOIN per_product p USING (product)
