-- 0-based rank of each distinct label of the panel's text columns.
WITH @ingest, @panel, labels AS (
    SELECT DISTINCT 'fac_name' AS "column", fac_name AS label FROM panel
    UNION SELECT DISTINCT 'fac_type', fac_type FROM panel
    UNION SELECT DISTINCT 'region', region FROM panel
    UNION SELECT DISTINCT 'district', district FROM panel
    UNION SELECT DISTINCT 'chiefdom', chiefdom FROM panel
)
SELECT "column", label, CAST(row_number() OVER (PARTITION BY "column" ORDER BY label) - 1 AS INT) AS code
FROM labels WHERE label IS NOT NULL
