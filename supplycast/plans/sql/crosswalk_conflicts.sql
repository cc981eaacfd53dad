-- Ids pointing to several master keys, and master keys reached by several ids.
SELECT 'id' AS kind, id_dhis2 AS value, count(DISTINCT hf_pk) AS n_targets,
       coalesce(bool_or(confirmed = 'Y'), false) AS any_confirmed
FROM facility_crosswalk GROUP BY id_dhis2 HAVING count(DISTINCT hf_pk) >= 2
UNION ALL
SELECT 'hf_pk', CAST(hf_pk AS VARCHAR), count(DISTINCT id_dhis2), coalesce(bool_or(confirmed = 'Y'), false)
FROM facility_crosswalk GROUP BY hf_pk HAVING count(DISTINCT id_dhis2) >= 2
