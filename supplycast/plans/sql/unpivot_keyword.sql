-- Long rows of every Dispensed column of the wide report, nulls included.
WITH @ingest, keys AS (SELECT DISTINCT hf_pk, date FROM ingested),
cols AS (SELECT DISTINCT element FROM ingested WHERE contains(element, 'Dispensed')),
cells AS (SELECT hf_pk, date, element, avg(value) AS value FROM ingested GROUP BY hf_pk, date, element)
SELECT k.hf_pk, k.date, c.element, v.value
FROM keys k CROSS JOIN cols c LEFT JOIN cells v ON v.hf_pk = k.hf_pk AND v.date = k.date AND v.element = c.element
