-- Reporting ids with no confirmed crosswalk row.
WITH per AS (
    SELECT org_unit, min(org_unit_name) AS name, count(*) AS n_rows,
           count(DISTINCT CASE WHEN period % 100 BETWEEN 1 AND 12 AND period >= 100 THEN period END) AS n_months
    FROM stock_reports GROUP BY org_unit
), xw AS (
    SELECT id_dhis2, max(CASE WHEN confirmed = 'Y' THEN 1 ELSE 0 END) AS conf FROM facility_crosswalk GROUP BY id_dhis2
)
SELECT p.org_unit, p.name, CASE WHEN x.id_dhis2 IS NULL THEN 'missing' ELSE 'unconfirmed' END AS reason,
       p.n_rows, p.n_months
FROM per p LEFT JOIN xw x ON x.id_dhis2 = p.org_unit
WHERE coalesce(x.conf, 0) = 0
