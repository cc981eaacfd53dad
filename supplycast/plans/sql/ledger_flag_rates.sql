-- Per product and month: ledger rows and how many fail each rule.
WITH @ledger
SELECT product, date, count(*) AS n_rows, sum(zero)::BIGINT AS n_zero,
       sum(balance)::BIGINT AS n_unbalanced, sum(stockout_flag)::BIGINT AS n_stockout,
       count(*) FILTER (WHERE zero = 0 AND balance = 0 AND stockout_flag = 0) AS n_clean,
       count(*) FILTER (WHERE zero = 0 AND balance = 0 AND stockout_flag = 0) / count(*) AS clean_share
FROM ledger_flagged GROUP BY product, date
