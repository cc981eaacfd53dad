-- District means of quantity and reported 3-month average, truncated, with facility counts.
WITH @ingest, @panel, district_facilities AS (
    SELECT district, count(DISTINCT fac_name) AS n_facilities FROM panel GROUP BY district
)
SELECT p.district, p.product, p.date,
       CAST(trunc(avg(p.quantity)) AS DOUBLE) AS quantity,
       CAST(trunc(avg(p.avg_3months)) AS DOUBLE) AS avg_3months,
       max(d.n_facilities) AS n_facilities
FROM panel p LEFT JOIN district_facilities d ON d.district = p.district
GROUP BY p.district, p.product, p.date
