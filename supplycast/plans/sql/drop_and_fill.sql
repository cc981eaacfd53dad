-- The panel before the outlier trim.
WITH @ingest, @panel
SELECT * FROM panel_untrimmed
