-- Deduplicated, linked report cells of the listed products.
WITH @ingest
SELECT * FROM ingested
