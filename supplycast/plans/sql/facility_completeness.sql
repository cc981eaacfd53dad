-- Months reported and null or missing dispensed cells per master facility.
WITH @ingest, per AS (
    SELECT hf_pk, count(DISTINCT date) AS months_reported,
           count(DISTINCT CASE WHEN contains(element, 'Dispensed') AND NOT contains(element, 'Opening')
                                    AND NOT contains(element, 'Received') AND value IS NOT NULL
                               THEN date::VARCHAR || '|' || product END) AS ok
    FROM ingested GROUP BY hf_pk
), n AS (SELECT count(*) AS np FROM medicines)
SELECT hf_pk, months_reported, months_reported * np - ok AS null_dispensed,
       (months_reported * np - ok) / (months_reported * np) AS null_share
FROM per, n
