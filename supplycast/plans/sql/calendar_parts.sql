-- Calendar parts of each ledger month.
WITH @ledger
SELECT org_unit, product, date, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
       CAST(isodow(date) - 1 AS INT) AS dayofweek, CAST(weekofyear(date) AS INT) AS weekofyear
FROM clean_ledger
