-- Per product improvement of the forecast over the reported 3-month average.
WITH @ingest, @scored, baseline AS (
    SELECT i.hf_pk, i.date, i.product, avg(i.value) AS b
    FROM ingested i JOIN medicines m ON m.product_code = i.product
    WHERE i.element = 'Average Monthly Consumption for ' || m.product_name || '- 3 Months'
    GROUP BY i.hf_pk, i.date, i.product
), rows AS (
    SELECT s.*, b.b FROM scored s JOIN baseline b USING (hf_pk, product, date)
    WHERE b.b IS NOT NULL AND s.y > 0
), per AS (
    SELECT product, 100 * median(abs(p - y) / y) AS model_pct, 100 * median(abs(b - y) / y) AS baseline_pct
    FROM rows GROUP BY product
), overall AS (SELECT 100 * median(abs(b - y) / y) AS overall_baseline_pct FROM rows)
SELECT product, model_pct, baseline_pct,
       CASE WHEN trunc(baseline_pct) != 0 THEN (trunc(baseline_pct) - trunc(model_pct)) / trunc(baseline_pct) END AS improvement,
       overall_baseline_pct
FROM per CROSS JOIN overall
