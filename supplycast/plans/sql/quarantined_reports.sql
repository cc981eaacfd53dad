-- Texts typed for cells with an invalid month or with values that contradict each other.
WITH named AS (
    SELECT r.org_unit, r.period, coalesce(r.data_name, e.name) AS element, r.value, r.stored_at,
           CASE WHEN regexp_matches(regexp_replace(r.value, '^\s+|\s+$', '', 'g'),
                                    '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(regexp_replace(r.value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS number
    FROM stock_reports r LEFT JOIN data_elements e ON e.data_element_id = r.data_element
    WHERE string_split(r.org_unit_name, ' ')[-1] IN ('MCHP', 'CHP', 'CHC', 'Hospital', 'Clinic')
      AND r.org_unit IN (SELECT id_dhis2 FROM facility_crosswalk WHERE confirmed = 'Y')
), texts AS (
    SELECT org_unit, period, element, value, any_value(number) AS number, count(*) AS n_rows, max(stored_at) AS last_stored
    FROM named WHERE NOT contains(element, 'Comments')
      AND EXISTS (SELECT 1 FROM medicines m WHERE contains(element, m.product_name))
    GROUP BY org_unit, period, element, value
), cells AS (
    SELECT org_unit, period, element, count(DISTINCT number) + count(DISTINCT CASE WHEN number IS NULL THEN 1 END) AS n_values
    FROM texts GROUP BY org_unit, period, element
)
SELECT t.org_unit, t.period, t.element, t.value,
       CASE WHEN t.period % 100 BETWEEN 1 AND 12 AND t.period >= 100 THEN 'conflict' ELSE 'period' END AS reason,
       t.number, t.n_rows, t.last_stored
FROM texts t JOIN cells c ON c.org_unit = t.org_unit AND c.period = t.period AND c.element = t.element
WHERE c.n_values > 1 OR NOT (t.period % 100 BETWEEN 1 AND 12 AND t.period >= 100)
