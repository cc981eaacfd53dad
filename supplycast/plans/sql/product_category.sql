-- Panel rows with their product's category.
WITH @ingest, @panel
SELECT p.hf_pk, p.product, p.date, p.quantity, m.category
FROM panel p LEFT JOIN medicines m ON m.product_code = p.product
