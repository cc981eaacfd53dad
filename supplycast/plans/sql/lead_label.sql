-- Target: the value one row later in the series.
WITH @ledger
SELECT org_unit, product, date, lead(value, 1) OVER (PARTITION BY org_unit, product ORDER BY date) AS target
FROM series
