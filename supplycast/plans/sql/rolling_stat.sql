-- Trailing 3-row mean of each series.
WITH @ledger
SELECT org_unit, product, date,
       avg(value) OVER (PARTITION BY org_unit, product ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS value
FROM series
