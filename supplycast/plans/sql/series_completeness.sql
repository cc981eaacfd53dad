-- Per facility and product: months with an entry of any product, and months without a
-- dispensed entry for the product, counted on the cells as reported.
WITH @ingest, reported AS (
    SELECT x.hf_pk, c.period, c.product, c.element, c.filled
    FROM ingest_cells c
    JOIN (SELECT DISTINCT * FROM facility_crosswalk) x ON x.id_dhis2 = c.org_unit AND x.confirmed = 'Y'
    WHERE c.period % 100 BETWEEN 1 AND 12 AND c.period >= 100 AND NOT contains(c.element, 'Comments')
      AND string_split(c.org_unit_name, ' ')[-1] IN ('MCHP', 'CHP', 'CHC', 'Hospital', 'Clinic')
), months AS (
    SELECT hf_pk, count(DISTINCT period) AS num_sample FROM reported GROUP BY hf_pk
), present AS (
    SELECT hf_pk, product, count(DISTINCT period) AS ok FROM reported
    WHERE filled AND contains(element, 'Dispensed') AND NOT contains(element, 'Opening') AND NOT contains(element, 'Received')
    GROUP BY hf_pk, product
)
SELECT m.hf_pk, p.product_code AS product, m.num_sample, m.num_sample - coalesce(pr.ok, 0) AS num_nans
FROM months m CROSS JOIN (SELECT DISTINCT product_code FROM medicines) p
LEFT JOIN present pr ON pr.hf_pk = m.hf_pk AND pr.product = p.product_code
