-- @ledger: report cells of the listed products, the flagged ledger and the clean ledger.
ledger_cells AS (
    SELECT r.org_unit, m.product_code AS product,
           make_date(r.year, r.month, 1) AS date,
           coalesce(r.data_name, e.name) AS element,
           CASE WHEN regexp_matches(regexp_replace(r.value, '^\s+|\s+$', '', 'g'),
                                    '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(regexp_replace(r.value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS number
    FROM stock_reports r
    LEFT JOIN data_elements e ON e.data_element_id = r.data_element
    JOIN medicines m ON contains(coalesce(r.data_name, e.name), m.product_name)
    WHERE r.month BETWEEN 1 AND 12 AND r.year IS NOT NULL
), ledger_measured AS (
    SELECT *, CASE WHEN contains(element, 'Opening') THEN 'opening'
                   WHEN contains(element, 'Received') THEN 'received'
                   WHEN contains(element, 'Dispensed') THEN 'dispensed'
                   WHEN contains(element, 'Losses') THEN 'adjusted'
                   WHEN contains(element, 'Closing') THEN 'closing'
                   WHEN contains(element, 'Days') THEN 'days_out'
                   WHEN contains(element, 'Stockout') THEN 'stockout'
                   ELSE 'amc' END AS measure
    FROM ledger_cells
), ledger_all AS (
    SELECT org_unit, product, date,
           avg(number) FILTER (WHERE measure = 'opening') AS opening,
           avg(number) FILTER (WHERE measure = 'received') AS received,
           avg(number) FILTER (WHERE measure = 'adjusted') AS adjusted,
           avg(number) FILTER (WHERE measure = 'dispensed') AS dispensed,
           avg(number) FILTER (WHERE measure = 'closing') AS closing,
           avg(number) FILTER (WHERE measure = 'days_out') AS days_out,
           avg(number) FILTER (WHERE measure = 'stockout') AS stockout,
           avg(number) FILTER (WHERE measure = 'amc') AS amc
    FROM ledger_measured GROUP BY org_unit, product, date
    HAVING count(number) > 0
), ledger_flagged AS (
    SELECT *,
           CASE WHEN coalesce(opening = 0 AND received = 0 AND adjusted = 0 AND dispensed = 0 AND closing = 0, false) THEN 1 ELSE 0 END AS zero,
           CASE WHEN coalesce(opening + received - dispensed + adjusted = closing, false) THEN 0 ELSE 1 END AS balance,
           CASE WHEN coalesce(days_out > 0 OR stockout = 1, false) THEN 1 ELSE 0 END AS stockout_flag
    FROM ledger_all
), clean_ledger AS (
    SELECT org_unit, product, date, opening, received, adjusted, dispensed, closing, days_out, stockout, amc
    FROM ledger_flagged WHERE zero = 0 AND balance = 0 AND stockout_flag = 0
), series AS (
    SELECT org_unit, product, date, coalesce(sum(dispensed), 0) AS value
    FROM clean_ledger GROUP BY org_unit, product, date
), default_cutoff AS (
    SELECT CAST(max(date) - INTERVAL 2 MONTH AS DATE) AS cutoff, max(date) AS latest FROM clean_ledger
)
-- @ingest: deduplicated cells of the listed products linked through confirmed crosswalk rows.
ingest_tagged AS (
    SELECT r.org_unit, r.org_unit_name, r.period, r.value AS entry, coalesce(r.data_name, e.name) AS element,
           m.product_code AS product,
           CASE WHEN regexp_matches(regexp_replace(r.value, '^\s+|\s+$', '', 'g'),
                                    '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(regexp_replace(r.value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS number
    FROM stock_reports r
    LEFT JOIN data_elements e ON e.data_element_id = r.data_element
    JOIN medicines m ON contains(coalesce(r.data_name, e.name), m.product_name)
), ingest_cells AS (
    SELECT org_unit, period, element, product, max(org_unit_name) AS org_unit_name, max(number) AS value,
           count(entry) > 0 AS filled,
           count(DISTINCT number) + max(CASE WHEN number IS NULL THEN 1 ELSE 0 END) AS n_values
    FROM ingest_tagged GROUP BY org_unit, period, element, product
), ingested AS (
    SELECT x.hf_pk, c.org_unit, c.org_unit_name AS fac_name, string_split(c.org_unit_name, ' ')[-1] AS fac_type,
           x.region, x.district, x.chiefdom, x.lat AS latitude, x.lon AS longitude,
           make_date(c.period // 100, c.period % 100, 1) AS date, c.product, c.element, c.value
    FROM ingest_cells c
    JOIN (SELECT DISTINCT * FROM facility_crosswalk) x ON x.id_dhis2 = c.org_unit AND x.confirmed = 'Y'
    WHERE c.period % 100 BETWEEN 1 AND 12 AND c.period >= 100 AND c.n_values <= 1
      AND NOT contains(c.element, 'Comments')
      AND string_split(c.org_unit_name, ' ')[-1] IN ('MCHP', 'CHP', 'CHC', 'Hospital', 'Clinic')
)
-- @panel: per facility, reporting unit, product and month measures, the masked quantity and the trimmed panel.
panel_kinds AS (
    SELECT *, CASE WHEN contains(element, '- 3 Months') THEN 'avg3'
                   WHEN contains(element, '- 6 Months') THEN 'avg6'
                   WHEN contains(element, 'Opening') THEN 'A'
                   WHEN contains(element, 'Received') THEN 'B'
                   WHEN contains(element, 'Dispensed') THEN 'D'
                   WHEN contains(element, 'Losses') THEN 'C'
                   WHEN contains(element, 'Closing') THEN 'E'
                   WHEN contains(element, 'Days') THEN 'F' END AS kind
    FROM ingested
), panel_measures AS (
    SELECT hf_pk, org_unit, product, date,
           avg(value) FILTER (WHERE kind = 'A') AS A, avg(value) FILTER (WHERE kind = 'B') AS B,
           avg(value) FILTER (WHERE kind = 'C') AS C, avg(value) FILTER (WHERE kind = 'D') AS D,
           avg(value) FILTER (WHERE kind = 'E') AS E, avg(value) FILTER (WHERE kind = 'F') AS F,
           avg(value) FILTER (WHERE kind = 'avg3') AS avg3, avg(value) FILTER (WHERE kind = 'avg6') AS avg6,
           max(CASE WHEN kind = 'D' THEN 1 ELSE 0 END) AS has_D,
           max(fac_name) AS fac_name, max(fac_type) AS fac_type, max(region) AS region,
           max(district) AS district, max(chiefdom) AS chiefdom, max(latitude) AS latitude,
           max(longitude) AS longitude
    FROM panel_kinds GROUP BY hf_pk, org_unit, product, date
), panel_masked AS (
    SELECT *, CASE WHEN coalesce(A, 0) + coalesce(B, 0) + coalesce(C, 0) + coalesce(D, 0) + coalesce(E, 0) + coalesce(F, 0) != 0
                    AND (coalesce(A + B - E = D, false) OR coalesce(B + C = D + E, false))
                    AND NOT coalesce(F > 0, false)
               THEN D END AS quantity
    FROM panel_measures
), panel_untrimmed AS (
    SELECT hf_pk, fac_name, fac_type, region, district, chiefdom, coalesce(latitude, 0) AS latitude,
           coalesce(longitude, 0) AS longitude, product, date, quantity,
           coalesce(avg3, 0) AS avg_3months, coalesce(avg6, 0) AS avg_6months
    FROM panel_masked WHERE quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hf_pk, product, date ORDER BY org_unit) = 1
), panel_thresholds AS (
    SELECT product, fac_type, quantile_cont(quantity, 0.95) AS thr
    FROM panel_untrimmed WHERE quantity != 0 GROUP BY product, fac_type
), panel AS (
    SELECT u.* FROM panel_untrimmed u LEFT JOIN panel_thresholds t USING (product, fac_type)
    WHERE t.thr IS NULL OR round(u.quantity, 6) <= round(t.thr, 6)
)
-- @allocation: hash-keyed draws, rank totals and the least-shortfall allocation per forecast row.
budget_rows AS (
    SELECT DISTINCT product, CAST(strptime(trim(date_f), '%-m/%-d/%y') AS DATE) AS date, budget
    FROM stock_budget
), budgets AS (
    SELECT product, date, max(budget) AS budget FROM budget_rows GROUP BY product, date
), forecasts AS (
    SELECT DISTINCT ON (date, product, hf_pk) hf_pk, product, date, target, tree_demand
    FROM tree_forecasts
), spread AS (
    SELECT hf_pk, product, max(CASE WHEN NOT isnan(standard_d) THEN standard_d END) AS sd
    FROM demand_spread GROUP BY hf_pk, product
), rows AS (
    SELECT f.date, f.product, f.hf_pk,
           list_sum(f.tree_demand) / len(f.tree_demand) AS mu,
           CASE WHEN s.sd > 80 THEN s.sd ELSE 80 END AS sigma,
           b.budget
    FROM forecasts f
    LEFT JOIN spread s ON s.hf_pk = f.hf_pk AND s.product = f.product
    LEFT JOIN budgets b ON b.date = f.date AND b.product = f.product
), hashed AS (
    SELECT r.*, g.s,
           md5('10:' || strftime(r.date, '%Y-%m-%d') || ':' || r.product || ':' || r.hf_pk || ':' || g.s) AS h
    FROM rows r, generate_series(1, 500) AS g(s)
    WHERE r.budget IS NOT NULL
), draws AS (
    SELECT date, product, hf_pk, budget,
           greatest(0.0, mu + sigma * sqrt(-2 * ln((CAST(('0x' || substr(h, 1, 8)) AS BIGINT) + 0.5) / 4294967296.0))
                                 * cos(2 * pi() * (CAST(('0x' || substr(h, 9, 8)) AS BIGINT) + 0.5) / 4294967296.0)) AS v
    FROM hashed
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date, product, hf_pk ORDER BY v) AS k FROM draws
), totals AS (
    SELECT date, product, k, sum(v) AS t, max(budget) AS budget FROM ranked GROUP BY date, product, k
), params AS (
    SELECT date, product, max(budget) AS budget, count(*) AS s,
           count(*) FILTER (WHERE t <= budget) AS j,
           coalesce(max(t) FILTER (WHERE t <= budget), 0) AS t_prev,
           min(t) FILTER (WHERE t > budget) AS t_next
    FROM totals GROUP BY date, product
), picks AS (
    SELECT r.date, r.product, r.hf_pk,
           coalesce(max(r.v) FILTER (WHERE r.k = p.j), 0) AS q_prev,
           max(r.v) FILTER (WHERE r.k = p.j + 1) AS q_next,
           max(r.v) FILTER (WHERE r.k = p.s) AS q_last,
           max(p.j) AS j, max(p.s) AS s, max(p.budget) AS budget, max(p.t_prev) AS t_prev, max(p.t_next) AS t_next
    FROM ranked r JOIN params p ON p.date = r.date AND p.product = r.product
    GROUP BY r.date, r.product, r.hf_pk
), allocation_rows AS (
    SELECT f.date, f.product, f.hf_pk, f.target,
           CASE WHEN pk.hf_pk IS NULL THEN NULL
                WHEN pk.j >= pk.s THEN pk.q_last
                ELSE pk.q_prev + (pk.budget - pk.t_prev) / (pk.t_next - pk.t_prev) * (pk.q_next - pk.q_prev)
           END AS allocation
    FROM forecasts f
    LEFT JOIN picks pk ON pk.date = f.date AND pk.product = f.product AND pk.hf_pk = f.hf_pk
)
-- @scored: stored forecasts with an actual; p is the mean tree prediction, y the target.
scored AS (
    SELECT hf_pk, product, date, list_sum(tree_demand) / len(tree_demand) AS p, target AS y
    FROM (SELECT DISTINCT ON (hf_pk, product, date) * FROM tree_forecasts)
    WHERE target IS NOT NULL
)
