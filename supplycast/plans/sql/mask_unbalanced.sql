-- Ledger measures per facility, reporting unit, product and month; quantity is D, nulled by neither ledger identity holding.
WITH @ingest, @panel
SELECT hf_pk, org_unit, product, date, A, B, C, D, E, F,
       CASE WHEN (coalesce(A + B - E = D, false) OR coalesce(B + C = D + E, false)) THEN D END AS quantity
FROM panel_measures
