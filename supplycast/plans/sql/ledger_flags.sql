-- Every ledger row with its zero, balance and stockout flags.
WITH @ledger
SELECT org_unit, product, date, opening, received, adjusted, dispensed, closing, days_out, stockout, amc,
       zero, balance, stockout_flag
FROM ledger_flagged
