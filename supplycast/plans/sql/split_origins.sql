-- Calendar labels; train before the default origin month with a target, test at it.
WITH @ledger, labelled AS (
    SELECT a.org_unit, a.product, a.date, b.value AS target
    FROM series a LEFT JOIN series b ON b.org_unit = a.org_unit AND b.product = a.product
                                   AND b.date = a.date + INTERVAL 1 MONTH
)
SELECT org_unit, product, date, target,
       CASE WHEN date = c.cutoff THEN 'test' ELSE 'train' END AS split
FROM labelled CROSS JOIN default_cutoff c
WHERE date = c.cutoff OR (date < c.cutoff AND target IS NOT NULL)
