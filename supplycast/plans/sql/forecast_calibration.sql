-- Share of actual demands within points of the normal and the tree distribution of demand.
WITH @allocation, points(percent, z) AS (
    VALUES (10, -1.2815515655446004), (25, -0.6744897501960817), (50, 0.0), (75, 0.6744897501960817), (90, 1.2815515655446004)
)
SELECT f.product, p.percent, count(*) AS n,
       avg(CASE WHEN round(f.target, 6) <= round(greatest(0, r.mu + r.sigma * p.z), 6) THEN 1.0 ELSE 0 END) AS plan_share,
       avg(CASE WHEN round(f.target, 6) <= round(CASE p.percent WHEN 10 THEN list_aggregate(f.tree_demand, 'quantile_cont', 0.1)
                WHEN 25 THEN list_aggregate(f.tree_demand, 'quantile_cont', 0.25) WHEN 50 THEN list_aggregate(f.tree_demand, 'quantile_cont', 0.5)
                WHEN 75 THEN list_aggregate(f.tree_demand, 'quantile_cont', 0.75) ELSE list_aggregate(f.tree_demand, 'quantile_cont', 0.9) END, 6)
                THEN 1.0 ELSE 0 END) AS tree_share
FROM forecasts f JOIN rows r ON r.date = f.date AND r.product = f.product AND r.hf_pk = f.hf_pk CROSS JOIN points p
WHERE f.target IS NOT NULL GROUP BY f.product, p.percent
