-- National totals of the panel per product and month.
WITH @ingest, @panel
SELECT product, date, coalesce(sum(quantity), 0) AS quantity, coalesce(sum(avg_3months), 0) AS avg_3months,
       coalesce(sum(avg_6months), 0) AS avg_6months, count(*) AS n_rows
FROM panel GROUP BY product, date
