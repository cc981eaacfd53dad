-- The plan with product and facility names.
WITH @allocation
SELECT a.date, a.product, m.product_name, a.hf_pk, f.facility_name, f.district, a.allocation
FROM allocation_rows a
LEFT JOIN medicines m ON m.product_code = a.product
LEFT JOIN (SELECT DISTINCT ON (hf_pk) hf_pk, facility_name, district FROM master_facilities) f ON f.hf_pk = a.hf_pk
