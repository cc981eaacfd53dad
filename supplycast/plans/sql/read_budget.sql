-- One budget per product and month, the month parsed from M/d/yy.
WITH @allocation
SELECT product, date, budget FROM budgets
