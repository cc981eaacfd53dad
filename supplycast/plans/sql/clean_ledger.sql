-- Clean monthly stock ledger: cells of the listed products, measures averaged per
-- facility, product and month, rows passing the zero, balance and stockout rules.
WITH @ledger
SELECT * FROM clean_ledger
