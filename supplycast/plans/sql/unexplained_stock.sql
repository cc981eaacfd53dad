-- Stock that the books lose or gain within a month or from one month to the next.
WITH @ledger, differences AS (
    SELECT a.org_unit, a.product, a.date, round(a.closing - (a.opening + a.received - a.dispensed + a.adjusted), 6) AS within,
           round(a.opening - b.closing, 6) AS between_months
    FROM ledger_flagged a LEFT JOIN ledger_flagged b
         ON b.org_unit = a.org_unit AND b.product = a.product AND b.date = a.date - INTERVAL 1 MONTH
), sized AS (
    SELECT *, greatest(0, coalesce(-within, 0)) + greatest(0, coalesce(-between_months, 0)) AS lost,
           greatest(0, coalesce(within, 0)) + greatest(0, coalesce(between_months, 0)) AS gained
    FROM differences
)
SELECT org_unit, product, count(*) AS n_rows, count(*) FILTER (WHERE within != 0) AS n_within,
       count(*) FILTER (WHERE between_months != 0) AS n_between, sum(lost) AS vanished, sum(gained) AS appeared,
       first(date ORDER BY round(lost, 6) DESC, date) FILTER (WHERE lost > 0) AS worst_date
FROM sized GROUP BY org_unit, product
