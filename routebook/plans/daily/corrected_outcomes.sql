-- uses: stop_worksheet, known_invoices, known_surveys
WITH orders AS (
    FROM known_invoices WHERE cases > 0 AND isfinite(cases) AND day BETWEEN '2024-01-24' AND '2024-01-29'
), facts AS (
    SELECT
        w.*,
        EXISTS (FROM orders o WHERE o.customer_id IS NOT DISTINCT FROM w.customer_id AND o.day = '2024-01-29') AS sold,
        EXISTS (FROM orders o WHERE o.customer_id = w.customer_id) AS sold_recently,
        (
            SELECT first(v.reason ORDER BY v.seq) FROM known_surveys v
            WHERE v.customer_id IS NOT DISTINCT FROM w.customer_id AND v.day = '2024-01-29' AND v.cleaned IS NOT NULL
        ) AS reason
    FROM stop_worksheet w
)
SELECT
    customer_id, territory, region, outcome AS published_outcome,
    CASE
        WHEN sold THEN 'Completed'
        WHEN reason IS NOT NULL THEN reason
        WHEN sold_recently THEN 'Service Completed In Last 6 Days'
        ELSE 'Missed Stop'
    END AS corrected_outcome
FROM facts
WHERE corrected_outcome <> outcome
