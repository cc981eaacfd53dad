-- Ledger measures per facility, reporting unit, product and month; quantity is D, nulled by A to F summing to zero.
WITH @ingest, @panel
SELECT hf_pk, org_unit, product, date, A, B, C, D, E, F,
       CASE WHEN coalesce(A, 0) + coalesce(B, 0) + coalesce(C, 0) + coalesce(D, 0) + coalesce(E, 0) + coalesce(F, 0) != 0 THEN D END AS quantity
FROM panel_measures
