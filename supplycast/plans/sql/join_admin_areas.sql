-- Panel rows with the master list's region, district and chiefdom.
WITH @ingest, @panel
SELECT p.hf_pk, p.product, p.date, p.quantity, m.region, m.district, m.chiefdom
FROM panel p JOIN master_facilities m ON m.hf_pk = p.hf_pk
