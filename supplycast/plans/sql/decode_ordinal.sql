-- Encoding then decoding the panel's text columns gives back the labels.
WITH @ingest, @panel
SELECT hf_pk, product, date, fac_name, fac_type, region, district, chiefdom FROM panel
