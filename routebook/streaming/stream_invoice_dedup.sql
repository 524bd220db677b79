-- The seq is that of the first copy to land, which within one batch is the lowest.
-- uses: known_invoices
SELECT invoice_no, customer_id, invoice_ts, cases AS total_cases, day AS invoice_day, min(seq) AS seq
FROM known_invoices
WHERE invoice_no IS NOT NULL
GROUP BY ALL
