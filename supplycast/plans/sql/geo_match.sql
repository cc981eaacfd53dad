-- One-to-one positional matches by brute force over all point and master pairs.
WITH pts AS (
    SELECT org_unit_id,
           CAST(regexp_extract(coordinates, '^\s*\[\s*([^,\s]+)\s*,', 1) AS DOUBLE) AS lon,
           CAST(regexp_extract(coordinates, ',\s*([^\]\s]+)\s*\]\s*$', 1) AS DOUBLE) AS lat
    FROM org_units
    WHERE feature_type = 'POINT'
      AND coalesce(regexp_matches(coordinates, '^\s*\[\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*,\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\]\s*$'), false)
), pairs AS (
    SELECT p.org_unit_id, m.hf_pk,
           2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(m.lat) - radians(p.lat)) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(m.lat)) * pow(sin((radians(m.lon) - radians(p.lon)) / 2), 2)))) AS distance_km
    FROM pts p CROSS JOIN master_facilities m
    WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL
), scored AS (
    SELECT *, greatest(0.0, 1 - distance_km * distance_km / 2) AS score FROM pairs
), best_master AS (
    SELECT * FROM scored WHERE score > 0.99
    QUALIFY row_number() OVER (PARTITION BY org_unit_id ORDER BY score DESC, hf_pk) = 1
)
SELECT org_unit_id, hf_pk, distance_km, score FROM best_master
QUALIFY row_number() OVER (PARTITION BY hf_pk ORDER BY score DESC, org_unit_id) = 1
