-- Point coordinates from '[lon, lat]' text; malformed text gives nulls.
WITH pts AS (
    SELECT org_unit_id, coordinates,
           coalesce(regexp_matches(coordinates, '^\s*\[\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*,\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\]\s*$'), false) AS ok
    FROM org_units WHERE feature_type = 'POINT'
)
SELECT org_unit_id,
       CASE WHEN ok THEN CAST(regexp_extract(coordinates, '^\s*\[\s*([^,\s]+)\s*,', 1) AS DOUBLE) END AS lon,
       CASE WHEN ok THEN CAST(regexp_extract(coordinates, ',\s*([^\]\s]+)\s*\]\s*$', 1) AS DOUBLE) END AS lat
FROM pts
