-- uses: known_invoices, home_stops, visit_log
WITH present AS (
    SELECT i.invoice_no, i.day, h.territory
    FROM known_invoices i LEFT JOIN home_stops h USING (customer_id)
    WHERE i.invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY i.invoice_no ORDER BY i.seq) = 1
), gaps AS (
    SELECT
        invoice_no + 1 AS first_missing, lead(invoice_no) OVER up - 1 AS last_missing,
        day AS day_before, lead(day) OVER up AS day_after,
        CASE WHEN day = lead(day) OVER up AND territory = lead(territory) OVER up THEN territory END AS territory
    FROM present
    WINDOW up AS (ORDER BY invoice_no)
)
SELECT
    *,
    CASE WHEN territory IS NOT NULL THEN (
        SELECT count(*) FROM visit_log v
        WHERE v.territory = g.territory AND v.visit_day = g.day_before AND NOT served AND NOT surveyed
    ) END AS open_visits
FROM gaps g
WHERE first_missing <= last_missing
