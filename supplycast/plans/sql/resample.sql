-- Monthly totals of dispensed per facility and product.
WITH @ledger
SELECT org_unit, product, CAST(date_trunc('month', date) AS DATE) AS period, coalesce(sum(dispensed), 0) AS value
FROM clean_ledger GROUP BY 1, 2, 3
