-- Running mean of each series' monthly dispensed quantity, current row included.
WITH @ledger
SELECT org_unit, product, date,
       avg(value) OVER (PARTITION BY org_unit, product ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM series
