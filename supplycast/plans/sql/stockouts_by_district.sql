-- Facilities out of stock per district, product and month, before ledger filtering.
WITH @ledger
SELECT x.district, l.product, l.date, count(DISTINCT l.org_unit) AS n_facilities,
       count(DISTINCT CASE WHEN coalesce(l.days_out > 0 OR l.stockout = 1, false) THEN l.org_unit END) AS n_stockout,
       avg(l.days_out) AS mean_days_out
FROM ledger_all l
JOIN (SELECT id_dhis2, district FROM (SELECT DISTINCT * FROM facility_crosswalk) WHERE confirmed = 'Y') x ON x.id_dhis2 = l.org_unit
GROUP BY x.district, l.product, l.date
