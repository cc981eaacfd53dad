-- Distinct report rows with the element and facility names of the registers; rows with
-- an id in neither register drop out.
SELECT r.*, e.name AS element_name, o.name AS unit_name
FROM (SELECT DISTINCT period, org_unit, org_unit_name, data_element, data_name, value, year, month, stored_at
      FROM stock_reports) r
JOIN data_elements e ON e.data_element_id = r.data_element
JOIN org_units o ON o.org_unit_id = r.org_unit
