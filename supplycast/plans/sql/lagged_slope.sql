-- Slope over 3 rows, and the same on the series shifted one row back.
WITH @ledger, shifted AS (
    SELECT *, coalesce(lag(value, 1) OVER (PARTITION BY org_unit, product ORDER BY date), value) AS prev
    FROM series
)
SELECT org_unit, product, date,
       coalesce((value - lag(value, 3) OVER w) / 3, 0) AS slope,
       coalesce((prev - lag(prev, 3) OVER w) / 3, 0) AS lagged_slope
FROM shifted
WINDOW w AS (PARTITION BY org_unit, product ORDER BY date)
