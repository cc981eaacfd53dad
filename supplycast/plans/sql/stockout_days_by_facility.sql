-- Running days and months out of stock per facility and product, and the facility's rank in its month.
WITH @ledger, running AS (
    SELECT org_unit, product, date, days_out, sum(coalesce(days_out, 0)) OVER w AS total_days,
           count(*) FILTER (WHERE days_out > 0 OR stockout = 1) OVER w AS months_out
    FROM ledger_flagged WINDOW w AS (PARTITION BY org_unit, product ORDER BY date ROWS UNBOUNDED PRECEDING)
)
SELECT *, rank() OVER (PARTITION BY product, date ORDER BY round(total_days, 6) DESC) AS position FROM running
