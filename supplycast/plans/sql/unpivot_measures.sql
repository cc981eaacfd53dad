-- Dispensed quantity and both reported averages per wide-report row and product: a
-- family's value is the mean of its non-null element columns for the product.
WITH @ingest, wide_cells AS (
    SELECT hf_pk, date, element, avg(value) AS v FROM ingested GROUP BY hf_pk, date, element
), wide_rows AS (
    SELECT DISTINCT hf_pk, date FROM ingested
), family_columns AS (
    SELECT DISTINCT e.element, m.product_code AS product,
           CASE WHEN contains(e.element, 'Quantity Dispensed') THEN 'dispensed'
                WHEN contains(e.element, '- 3 Months') THEN 'avg_3months'
                WHEN contains(e.element, '- 6 Months') THEN 'avg_6months' END AS family
    FROM (SELECT DISTINCT element FROM ingested) e
    JOIN medicines m ON contains(e.element, m.product_name)
), complete_products AS (
    SELECT product FROM family_columns WHERE family IS NOT NULL
    GROUP BY product HAVING count(DISTINCT family) = 3
), family_cells AS (
    SELECT c.hf_pk, c.date, f.product, f.family, c.v
    FROM wide_cells c JOIN family_columns f ON f.element = c.element
)
SELECT r.hf_pk, r.date, p.product,
       avg(fc.v) FILTER (WHERE fc.family = 'dispensed') AS dispensed,
       avg(fc.v) FILTER (WHERE fc.family = 'avg_3months') AS avg_3months,
       avg(fc.v) FILTER (WHERE fc.family = 'avg_6months') AS avg_6months
FROM wide_rows r CROSS JOIN complete_products p
LEFT JOIN family_cells fc ON fc.hf_pk = r.hf_pk AND fc.date = r.date AND fc.product = p.product
GROUP BY r.hf_pk, r.date, p.product
