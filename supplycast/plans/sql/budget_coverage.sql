-- Budget against forecast demand, allocation and unmet demand per month and product.
WITH @allocation, demand AS (
    SELECT date, product, count(*) AS n_facilities, sum(list_sum(tree_demand) / len(tree_demand)) AS forecast_mean
    FROM forecasts GROUP BY date, product
), planned AS (
    SELECT date, product, sum(allocation) AS allocated,
           sum(CASE WHEN target IS NOT NULL AND allocation IS NOT NULL THEN greatest(target - allocation, 0) END) AS unmet
    FROM allocation_rows GROUP BY date, product
)
SELECT d.date, d.product, b.budget, d.n_facilities, d.forecast_mean, p.allocated, p.unmet,
       CASE WHEN d.forecast_mean != 0 THEN b.budget / d.forecast_mean END AS coverage
FROM demand d LEFT JOIN budgets b USING (date, product) LEFT JOIN planned p USING (date, product)
