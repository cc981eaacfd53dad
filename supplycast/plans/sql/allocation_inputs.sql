-- Demand distribution and budget of each forecast row.
WITH @allocation
SELECT f.date, f.product, f.hf_pk, f.target,
       list_sum(f.tree_demand) / len(f.tree_demand) AS mu,
       CASE WHEN s.sd > 80 THEN s.sd ELSE 80 END AS sigma,
       b.budget
FROM forecasts f
LEFT JOIN spread s ON s.hf_pk = f.hf_pk AND s.product = f.product
LEFT JOIN budgets b ON b.date = f.date AND b.product = f.product
