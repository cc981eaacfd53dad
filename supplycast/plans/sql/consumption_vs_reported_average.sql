-- Own 3-month mean of dispensed against the reported 3-month average.
WITH @ledger, reported AS (
    SELECT c.org_unit, c.product, c.date, avg(c.number) AS reported
    FROM ledger_cells c JOIN medicines m ON m.product_code = c.product
    WHERE c.element = 'Average Monthly Consumption for ' || m.product_name || '- 3 Months'
    GROUP BY 1, 2, 3 HAVING avg(c.number) IS NOT NULL
), computed AS (
    SELECT org_unit, product, date,
           avg(dispensed) OVER (PARTITION BY org_unit, product ORDER BY year(date) * 12 + month(date)
                                RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS computed
    FROM clean_ledger
)
SELECT org_unit, product, date, computed, reported, reported - computed AS diff
FROM computed JOIN reported USING (org_unit, product, date)
