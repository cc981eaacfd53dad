-- Nearest free master facility by name, within the district of each facility without a confirmed link.
WITH units AS (
    SELECT org_unit_id, trim(regexp_replace(lower(parent_name), '[\s_]+', ' ', 'g')) AS place,
           trim(regexp_replace(lower(name), '[\s_]+', ' ', 'g')) AS name
    FROM org_units WHERE org_unit_id NOT IN (SELECT id_dhis2 FROM facility_crosswalk WHERE confirmed = 'Y' AND id_dhis2 IS NOT NULL)
), free AS (
    SELECT hf_pk, trim(regexp_replace(lower(district), '[\s_]+', ' ', 'g')) AS place,
           trim(regexp_replace(lower(facility_name || ' ' || facility_type), '[\s_]+', ' ', 'g')) AS name
    FROM master_facilities WHERE hf_pk NOT IN (SELECT hf_pk FROM facility_crosswalk WHERE confirmed = 'Y')
), pairs AS (
    SELECT org_unit_id, hf_pk, levenshtein(u.name, f.name) AS edits
    FROM units u LEFT JOIN free f USING (place)
)
SELECT org_unit_id, min(hf_pk) AS hf_pk, min(edits) AS edits, count(hf_pk) AS n_best
FROM (SELECT *, rank() OVER (PARTITION BY org_unit_id ORDER BY edits) AS r FROM pairs) WHERE r = 1 GROUP BY org_unit_id
