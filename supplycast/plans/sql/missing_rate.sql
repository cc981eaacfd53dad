-- Monthly percentage of expected facility-product dispensed reports missing or unusable.
WITH @ingest, @panel, bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel_measures),
grid AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS date FROM bounds),
rows AS (
    SELECT date, count(*) AS present, count(*) FILTER (WHERE usable = 0) AS null_rows
    FROM (SELECT date, count(quantity) AS usable FROM panel_masked WHERE has_D = 1 GROUP BY hf_pk, product, date)
    GROUP BY date
), expected AS (
    SELECT (SELECT count(DISTINCT hf_pk) FROM ingested) * (SELECT count(*) FROM medicines) AS expected
)
SELECT g.date, e.expected, coalesce(r.present, 0) AS present, coalesce(r.null_rows, 0) AS null_rows,
       100.0 * (e.expected - coalesce(r.present, 0) + coalesce(r.null_rows, 0)) / e.expected AS missing_rate
FROM grid g CROSS JOIN expected e LEFT JOIN rows r USING (date)
