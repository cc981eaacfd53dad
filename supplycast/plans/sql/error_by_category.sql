-- Forecast and reported-average median APE per category, actuals at least 1.
WITH @ingest, @scored, baseline AS (
    SELECT i.hf_pk, i.date, i.product, avg(i.value) AS b
    FROM ingested i JOIN medicines m ON m.product_code = i.product
    WHERE i.element = 'Average Monthly Consumption for ' || m.product_name || '- 3 Months'
    GROUP BY i.hf_pk, i.date, i.product
), rows AS (
    SELECT s.*, b.b, m.category FROM scored s
    JOIN baseline b USING (hf_pk, product, date)
    LEFT JOIN medicines m ON m.product_code = s.product
    WHERE b.b IS NOT NULL AND s.y >= 1
)
SELECT category, count(*) AS n, median(abs(p - y) / y) AS model_median_ape, median(abs(b - y) / y) AS baseline_median_ape
FROM rows GROUP BY category
