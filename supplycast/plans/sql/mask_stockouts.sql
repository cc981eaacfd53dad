-- Ledger measures per facility, reporting unit, product and month; quantity is D, nulled by days out of stock.
WITH @ingest, @panel
SELECT hf_pk, org_unit, product, date, A, B, C, D, E, F,
       CASE WHEN NOT coalesce(F > 0, false) THEN D END AS quantity
FROM panel_measures
