-- Dispensed totals of the last three months as known on the 15th after the latest month, and
-- their estimates from how full the twelve months before those were at the same age.
WITH valid AS (
    SELECT *, make_date(period // 100, period % 100, 1) AS date,
           CASE WHEN regexp_matches(regexp_replace(value, '^\s+|\s+$', '', 'g'),
                                    '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS number
    FROM stock_reports WHERE period % 100 BETWEEN 1 AND 12 AND period >= 100
), latest AS (
    SELECT max(date) AS month, CAST(max(date) + INTERVAL 1 MONTH + INTERVAL 14 DAY AS DATE) AS as_of FROM valid
), estimated AS (
    SELECT CAST(month - to_months(CAST(i AS INTEGER)) AS DATE) AS date, as_of,
           date_diff('day', CAST(month - to_months(CAST(i AS INTEGER)) + INTERVAL 1 MONTH AS DATE), as_of) AS age_days
    FROM latest, range(3) AS r(i)
), months AS (
    SELECT CAST(month - to_months(CAST(i AS INTEGER)) AS DATE) AS date, i >= 3 AS in_model, as_of FROM latest, range(15) AS r(i)
), moments AS (
    SELECT date, in_model, 'known' AS moment, CAST(as_of AS TIMESTAMP) AS until FROM months
    UNION ALL SELECT date, in_model, 'final', TIMESTAMP '9999-01-01' FROM months
    UNION ALL SELECT m.date, m.in_model, 'age ' || e.age_days,
                     m.date + INTERVAL 1 MONTH + to_days(CAST(e.age_days AS INTEGER)) FROM months m, estimated e
), cells AS (
    SELECT v.org_unit, v.period, v.data_element, m.date, m.in_model, m.moment,
           arg_max({'name': v.data_name, 'number': v.number},
                   (v.stored_at, v.number IS NOT NULL, coalesce(v.number, -1e308), v.value)) AS cell
    FROM valid v JOIN moments m ON m.date = v.date AND CAST(v.stored_at AS TIMESTAMP) < m.until
    GROUP BY ALL
), totals AS (
    SELECT p.product_code AS product, c.date, c.in_model, c.moment, sum(c.cell.number) AS total
    FROM cells c LEFT JOIN data_elements e ON e.data_element_id = c.data_element
    JOIN medicines p ON contains(coalesce(c.cell.name, e.name), p.product_name)
    WHERE contains(coalesce(c.cell.name, e.name), 'Dispensed')
    GROUP BY ALL
), found AS (
    SELECT p.product_code AS product, e.date, CAST(e.age_days AS INTEGER) AS age_days,
           coalesce(sum(t.total) FILTER (WHERE t.date = e.date AND t.moment = 'known'), 0) AS known,
           coalesce(sum(t.total) FILTER (WHERE t.in_model AND t.moment = 'age ' || e.age_days), 0)
               / nullif(sum(t.total) FILTER (WHERE t.in_model AND t.moment = 'known'), 0) AS share,
           coalesce(sum(t.total) FILTER (WHERE t.date = e.date AND t.moment = 'final'), 0) AS final
    FROM (SELECT DISTINCT product_code FROM medicines) p CROSS JOIN estimated e
    LEFT JOIN totals t ON t.product = p.product_code
    GROUP BY ALL
)
SELECT product, date, age_days, known, share, known / nullif(share, 0) AS estimate, final FROM found
