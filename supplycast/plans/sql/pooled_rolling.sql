-- Rolling 3-month mean of each product's monthly total, joined to every row.
WITH @ledger, totals AS (
    SELECT product, date, coalesce(sum(value), 0) AS total FROM series GROUP BY product, date
), pooled AS (
    SELECT product, date, avg(total) OVER (PARTITION BY product ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS pooled_mean
    FROM totals
)
SELECT s.org_unit, s.product, s.date, p.pooled_mean FROM series s LEFT JOIN pooled p USING (product, date)
