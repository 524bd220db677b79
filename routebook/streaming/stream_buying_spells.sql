-- uses: known_invoices
WITH marked AS (
    SELECT
        customer_id, invoice_ts,
        invoice_ts > lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) + INTERVAL 672 HOUR AS breaks
    FROM known_invoices
    WHERE is_sale AND invoice_ts <= TIMESTAMP '2024-01-30 08:00:00'
), numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS spell FROM marked
)
SELECT
    customer_id, min(invoice_ts) AS first_sale_ts, max(invoice_ts) AS last_sale_ts, count(*) AS invoices,
    max(invoice_ts) < TIMESTAMP '2024-01-30 08:00:00' - INTERVAL 672 HOUR AS lapsed
FROM numbered
GROUP BY customer_id, spell
