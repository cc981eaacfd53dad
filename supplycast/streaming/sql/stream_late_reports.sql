-- Submission delay per facility and report month (limit 45 days).
WITH rows AS (
    SELECT org_unit, period, stored_at,
           datediff('day', make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH, CAST(stored_at AS DATE)) AS delay
    FROM stock_reports WHERE period % 100 BETWEEN 1 AND 12 AND period >= 100
)
SELECT org_unit, period, count(*) AS n_rows, count(*) FILTER (WHERE delay > 45) AS n_late,
       CAST(max(delay) AS INT) AS max_delay_days, min(stored_at) AS first_stored
FROM rows GROUP BY org_unit, period
