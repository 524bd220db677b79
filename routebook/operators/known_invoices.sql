-- Invoices with NaN as null, their date, their quantity as a decimal, and whether they are a sale.
SELECT
    seq, customer_id, invoice_ts, invoice_no, received_ts,
    CAST(invoice_ts AS DATE) AS day,
    CASE WHEN NOT isnan(total_cases) THEN total_cases END AS cases,
    CAST(coalesce(cases, 0) AS DECIMAL(18, 6)) AS exact,
    customer_id IS NOT NULL AND invoice_ts IS NOT NULL AND cases IS DISTINCT FROM 0 AS is_sale
FROM invoices
