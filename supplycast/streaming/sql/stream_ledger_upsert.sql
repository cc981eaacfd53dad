-- The streamed ledger equals the clean ledger computed on all report rows.
WITH @ledger
SELECT * FROM clean_ledger
