-- uses: stop_worksheet, known_invoices, known_surveys
WITH facts AS (
    SELECT
        w.*,
        w.sale_made = 'Yes' AS sold,
        EXISTS (
            FROM known_invoices i WHERE i.customer_id = w.customer_id AND i.day = '2024-01-29' AND i.invoice_ts > i.day
        ) AS timed,
        EXISTS (
            FROM known_surveys v WHERE v.customer_id = w.customer_id AND v.day = '2024-01-29' AND v.reason IS NOT NULL
        ) AS any_reason,
        (
            SELECT first(v.reason ORDER BY v.seq) FROM known_surveys v
            WHERE v.customer_id = w.customer_id AND v.survey_ts = TIMESTAMP '2024-01-29'
        ) IS NOT NULL AS deciding_reason
    FROM stop_worksheet w
    WHERE w.customer_id IS NOT NULL
), checks AS (
    SELECT customer_id, territory, outcome, unnest([
        CASE WHEN sold AND net_cases <= 0 THEN 'no_net_sale' END,
        CASE WHEN NOT sold AND timed THEN 'timed_invoice' END,
        CASE WHEN NOT sold AND last_sale_ts > TIMESTAMP '2024-01-30 08:00:00' THEN 'future_sale' END,
        CASE WHEN NOT sold AND last_sale_ts IS NOT NULL AND last_sale_cases IS NULL THEN 'null_quantity' END,
        CASE WHEN sold AND deciding_reason THEN 'reason_over_sale' END,
        CASE WHEN any_reason AND NOT deciding_reason THEN 'ignored_reason' END
    ]) AS finding
    FROM facts
)
SELECT customer_id, finding, territory, outcome FROM checks WHERE finding IS NOT NULL
