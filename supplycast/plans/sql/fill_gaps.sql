-- Monthly grid of each series from its first to its last month, by a calendar join.
WITH @ledger, bounds AS (
    SELECT org_unit, product, min(date) AS lo, max(date) AS hi FROM clean_ledger GROUP BY org_unit, product
), grid AS (
    SELECT org_unit, product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM bounds
)
SELECT g.org_unit, g.product, g.date, l.dispensed
FROM grid g LEFT JOIN clean_ledger l USING (org_unit, product, date)
