-- Valid, unambiguous report cells linked through confirmed crosswalk rows, all facility types.
WITH @ingest
SELECT x.hf_pk, c.org_unit, c.org_unit_name AS fac_name, string_split(c.org_unit_name, ' ')[-1] AS fac_type,
       x.region, x.district, x.chiefdom, x.lat AS latitude, x.lon AS longitude,
       make_date(c.period // 100, c.period % 100, 1) AS date, c.product, c.element, c.value
FROM ingest_cells c
JOIN (SELECT DISTINCT * FROM facility_crosswalk) x ON x.id_dhis2 = c.org_unit AND x.confirmed = 'Y'
WHERE c.period % 100 BETWEEN 1 AND 12 AND c.period >= 100 AND c.n_values <= 1
  AND NOT contains(c.element, 'Comments')
