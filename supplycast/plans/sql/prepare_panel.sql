-- Consumption panel with masked ledgers, both averages present and outliers trimmed.
WITH @ingest, @panel
SELECT * FROM panel
