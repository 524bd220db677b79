-- uses: calendar_days, first_territories, known_invoices
WITH planned AS (
    SELECT c.day AS visit_day, s.*
    FROM calendar_days c JOIN stops s USING (phase, day_of_week)
    WHERE c.day BETWEEN '2023-08-14' AND '2024-01-29' AND isodow(c.day) <= 5 AND s.customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.day, s.customer_id ORDER BY s.seq) = 1
), billed AS (
    SELECT customer_id, invoice_ts, CAST(sum(exact) AS DOUBLE) AS cases FROM known_invoices GROUP BY ALL
)
SELECT
    p.visit_day, p.customer_id, p.territory, t.region, p.channel, p.stop_no,
    b.cases IS NOT NULL AS served,
    EXISTS (FROM surveys v WHERE v.customer_id = p.customer_id AND v.survey_ts = p.visit_day) AS surveyed,
    b.cases
FROM planned p
LEFT JOIN first_territories t ON t.territory IS NOT DISTINCT FROM p.territory
LEFT JOIN billed b ON b.customer_id = p.customer_id AND b.invoice_ts = p.visit_day
