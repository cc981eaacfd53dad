-- Every row once, plus one copy of rows at or above the 0.9 quantile of dispensed.
WITH @ledger, thr AS (SELECT quantile_cont(dispensed, 0.9) AS t FROM clean_ledger)
SELECT org_unit, product, date, dispensed, 0 AS copy FROM clean_ledger
UNION ALL
SELECT org_unit, product, date, dispensed, 1 AS copy FROM clean_ledger, thr WHERE dispensed >= thr.t
