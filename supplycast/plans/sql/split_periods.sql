-- train / val / test by counting two test and two validation months back from the latest.
WITH @ledger
SELECT org_unit, product, date,
       CASE WHEN date < c.latest - INTERVAL 3 MONTH THEN 'train'
            WHEN date <= c.latest - INTERVAL 2 MONTH THEN 'val' ELSE 'test' END AS split
FROM clean_ledger CROSS JOIN default_cutoff c
