-- Clean ledger with crosswalk position and district and the master type; complete rows only.
WITH @ledger, rows AS (
    SELECT l.org_unit, l.date, l.product, l.dispensed AS quantity, l.closing AS soh, x.hf_pk,
           mf.facility_type, x.lat, x.lon, x.district
    FROM clean_ledger l
    LEFT JOIN (SELECT DISTINCT id_dhis2, hf_pk, lat, lon, district FROM facility_crosswalk) x ON x.id_dhis2 = l.org_unit
    LEFT JOIN master_facilities mf ON mf.hf_pk = x.hf_pk
)
SELECT * FROM rows
WHERE org_unit IS NOT NULL AND date IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL
  AND soh IS NOT NULL AND hf_pk IS NOT NULL AND facility_type IS NOT NULL AND lat IS NOT NULL
  AND lon IS NOT NULL AND district IS NOT NULL
