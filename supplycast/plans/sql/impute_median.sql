-- Median fill before the default cutoff (two months before the latest ledger month).
WITH @ledger, bounds AS (
    SELECT org_unit, product, min(date) AS lo, max(date) AS hi FROM clean_ledger GROUP BY org_unit, product
), grid AS (
    SELECT g.org_unit, g.product, g.date, l.dispensed FROM (
        SELECT org_unit, product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM bounds) g
    LEFT JOIN clean_ledger l USING (org_unit, product, date)
), stats AS (
    SELECT g.org_unit, g.product, count(dispensed) AS n, median(dispensed) AS med
    FROM grid g, default_cutoff c WHERE g.date < c.cutoff GROUP BY g.org_unit, g.product
)
SELECT g.org_unit, g.product, g.date,
       CASE WHEN g.date < c.cutoff AND g.dispensed IS NULL AND coalesce(s.n, 0) > 10 THEN s.med ELSE g.dispensed END AS dispensed,
       (g.date < c.cutoff AND g.dispensed IS NULL AND coalesce(s.n, 0) > 10) AS filled
FROM grid g CROSS JOIN default_cutoff c LEFT JOIN stats s USING (org_unit, product)
