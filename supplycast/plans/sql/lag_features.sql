-- Values one to six rows earlier; a missing lag takes the running mean.
WITH @ledger, running AS (
    SELECT *, avg(value) OVER (PARTITION BY org_unit, product ORDER BY date ROWS UNBOUNDED PRECEDING) AS mean FROM series
)
SELECT org_unit, product, date,
       coalesce(lag(value, 1) OVER w, mean) AS lag_1,
       coalesce(lag(value, 2) OVER w, mean) AS lag_2,
       coalesce(lag(value, 3) OVER w, mean) AS lag_3,
       coalesce(lag(value, 4) OVER w, mean) AS lag_4,
       coalesce(lag(value, 5) OVER w, mean) AS lag_5,
       coalesce(lag(value, 6) OVER w, mean) AS lag_6
FROM running
WINDOW w AS (PARTITION BY org_unit, product ORDER BY date)
