-- Days that the latest closing stock lasts at the use per day in stock of three calendar months.
WITH @ledger, latest AS (
    SELECT org_unit, product, date, closing FROM ledger_flagged WHERE closing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY org_unit, product ORDER BY date DESC) = 1
), recent AS (
    SELECT org_unit, product, date, dispensed,
           least(day(last_day(date)), greatest(0, day(last_day(date)) - coalesce(days_out, 0))) AS days
    FROM ledger_flagged WHERE dispensed IS NOT NULL
), used AS (
    SELECT l.org_unit, l.product, l.date, l.closing, coalesce(sum(r.dispensed), 0) AS used, coalesce(sum(r.days), 0) AS days_in_stock
    FROM latest l LEFT JOIN recent r ON r.org_unit = l.org_unit AND r.product = l.product
         AND r.date BETWEEN l.date - INTERVAL 2 MONTH AND l.date
    GROUP BY ALL
)
SELECT *, CASE WHEN days_in_stock != 0 THEN used / days_in_stock END AS daily_use,
       CASE WHEN days_in_stock != 0 AND used > 0 THEN greatest(closing, 0) * days_in_stock / used END AS days_left
FROM used
