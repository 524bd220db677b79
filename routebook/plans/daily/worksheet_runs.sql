-- The worksheet of each row of `runs`: run_ts, expected_day, the span of invoices from first_ts
-- through last_ts, and the time arrived_by until which invoices and surveys had to be received.
-- It joins first and keeps each customer's first row afterwards, the reverse of the Spark plan.
-- uses: calendar_days, known_invoices, known_surveys
WITH seen AS (
    SELECT r.run_id, r.expected_day, i.*
    FROM runs r
    JOIN known_invoices i ON i.invoice_ts BETWEEN r.first_ts AND r.last_ts
    WHERE i.invoice_ts <> date_trunc('day', r.run_ts) AND coalesce(i.received_ts <= r.arrived_by, true)
), on_the_day AS (
    SELECT run_id, customer_id, round_even(CAST(sum(exact) AS DOUBLE) * 100, 0) / 100 + 0::DOUBLE AS net
    FROM seen WHERE invoice_ts = expected_day GROUP BY ALL
), last_sales AS (
    SELECT * FROM seen WHERE is_sale
    QUALIFY row_number() OVER (PARTITION BY run_id, customer_id ORDER BY invoice_ts DESC, seq DESC) = 1
), forms AS (
    SELECT r.run_id, v.* FROM runs r JOIN known_surveys v ON v.survey_ts = r.expected_day
    WHERE coalesce(v.received_ts <= r.arrived_by, true)
)
SELECT
    r.run_id, r.run_ts, s.* EXCLUDE (seq), t.region, t.district, r.expected_day,
    CASE WHEN d.run_id IS NOT NULL THEN r.expected_day END AS invoice_on_expected_day,
    CASE WHEN d.run_id IS NOT NULL THEN 'Yes' ELSE 'No' END AS sale_made,
    CASE WHEN s.customer_id IS NOT NULL THEN d.net END AS net_cases,
    CASE WHEN net_cases <> 0 THEN 1 ELSE 0 END AS positive_sale,
    l.invoice_ts AS last_sale_ts,
    l.cases AS last_sale_cases,
    CASE
        WHEN sale_made = 'Yes' THEN 'Completed'
        WHEN l.cases IS NOT NULL THEN 'Service Completed In Last 6 Days'
        ELSE '6 Day Non Buy'
    END AS service_status,
    CASE
        WHEN f.reason IS NOT NULL THEN f.reason
        WHEN service_status <> '6 Day Non Buy' THEN service_status
        WHEN l.invoice_ts IS NULL THEN 'Missed Stop'
        ELSE 'Completed'
    END AS outcome
FROM runs r
JOIN calendar_days c ON c.day = r.expected_day
JOIN stops s ON s.phase = c.phase AND s.day_of_week = c.day_of_week
LEFT JOIN territories t ON t.territory IS NOT DISTINCT FROM s.territory
LEFT JOIN on_the_day d ON d.run_id = r.run_id AND d.customer_id IS NOT DISTINCT FROM s.customer_id
LEFT JOIN last_sales l ON l.run_id = r.run_id AND l.customer_id = s.customer_id
LEFT JOIN forms f ON f.run_id = r.run_id AND f.customer_id IS NOT DISTINCT FROM s.customer_id
QUALIFY row_number() OVER (PARTITION BY r.run_id, s.customer_id ORDER BY s.seq, t.seq, f.seq) = 1
