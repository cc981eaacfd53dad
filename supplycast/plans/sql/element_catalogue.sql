-- Element names of the reports with the product they name and their ledger measure.
WITH names AS (
    SELECT DISTINCT coalesce(r.data_name, e.name) AS element
    FROM stock_reports r LEFT JOIN data_elements e ON e.data_element_id = r.data_element
    WHERE coalesce(r.data_name, e.name) IS NOT NULL
)
SELECT n.element, m.product_code AS product,
       CASE WHEN contains(n.element, 'Opening') THEN 'opening'
            WHEN contains(n.element, 'Received') THEN 'received'
            WHEN contains(n.element, 'Dispensed') THEN 'dispensed'
            WHEN contains(n.element, 'Losses') THEN 'adjusted'
            WHEN contains(n.element, 'Closing') THEN 'closing'
            WHEN contains(n.element, 'Days') THEN 'days_out'
            WHEN contains(n.element, 'Stockout') THEN 'stockout'
            ELSE 'amc' END AS measure
FROM names n JOIN medicines m ON contains(n.element, m.product_name)
