-- Reported 3-month average per facility, month and product, labelled as dispensed.
WITH @ingest
SELECT i.hf_pk, i.date, i.product, m.product_name || '- Quantity Dispensed (D)' AS element, avg(i.value) AS value
FROM ingested i JOIN medicines m ON m.product_code = i.product
WHERE i.element = 'Average Monthly Consumption for ' || m.product_name || '- 3 Months'
GROUP BY i.hf_pk, i.date, i.product, m.product_name
