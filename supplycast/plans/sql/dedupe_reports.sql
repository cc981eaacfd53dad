-- Report rows without the export index column, each distinct row once.
SELECT DISTINCT period, org_unit, org_unit_name, data_element, data_name, value, year, month, stored_at
FROM stock_reports
