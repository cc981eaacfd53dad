-- Summary of each series before the default cutoff, inner-joined to its rows.
WITH @ledger, stats AS (
    SELECT s.org_unit, s.product, sum(value) AS v_sum, median(value) AS v_median, avg(value) AS v_mean,
           count(value) AS v_length, stddev_pop(value) AS v_std, var_pop(value) AS v_var,
           sqrt(avg(value * value)) AS v_rms, max(value) AS v_max, max(abs(value)) AS v_absmax, min(value) AS v_min
    FROM series s, default_cutoff c WHERE s.date < c.cutoff GROUP BY s.org_unit, s.product
)
SELECT s.org_unit, s.product, s.date, v_sum, v_median, v_mean, v_length, v_std, v_var, v_rms, v_max, v_absmax, v_min
FROM series s JOIN stats USING (org_unit, product)
