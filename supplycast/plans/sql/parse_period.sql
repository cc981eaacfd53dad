-- Month start of each distinct period, from yyyyMM and from year and month.
SELECT DISTINCT period, year, month,
       CASE WHEN period % 100 BETWEEN 1 AND 12 AND period >= 100
            THEN make_date(CAST(period // 100 AS INTEGER), CAST(period % 100 AS INTEGER), 1) END AS date_from_period,
       CASE WHEN month BETWEEN 1 AND 12 AND year IS NOT NULL
            THEN make_date(year, month, 1) END AS date_from_parts
FROM stock_reports
