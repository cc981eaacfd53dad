-- Whether the month of the latest stored_at is still incomplete.
WITH t AS (SELECT CAST(max(stored_at) AS DATE) AS d FROM stock_reports)
SELECT 'MS' AS frequency,
       CASE WHEN date_trunc('month', d + INTERVAL 5 DAY) > date_trunc('month', d) THEN NULL
            ELSE CAST(date_trunc('month', d) AS DATE) END AS incomplete_start FROM t
