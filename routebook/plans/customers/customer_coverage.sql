WITH counted AS (
    SELECT
        customer_id,
        count(*) FILTER (source = 'stop') AS stop_rows,
        count(*) FILTER (source = 'invoice') AS invoice_rows,
        count(*) FILTER (source = 'survey') AS survey_rows,
        max(ts) AS last_seen_ts
    FROM (
        SELECT 'invoice' AS source, customer_id, invoice_ts AS ts FROM invoices
        UNION ALL SELECT 'survey', customer_id, survey_ts FROM surveys
        UNION ALL SELECT 'stop', customer_id, NULL FROM stops
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    customer_id,
    CASE
        WHEN stop_rows > 0 THEN 'never_billed'
        WHEN invoice_rows > 0 THEN 'unscheduled_buyer'
        ELSE 'survey_only'
    END AS status,
    stop_rows, invoice_rows, survey_rows, last_seen_ts
FROM counted
WHERE stop_rows = 0 OR invoice_rows = 0
