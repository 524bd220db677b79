-- uses: known_invoices
SELECT
    invoice_no, seq, customer_id, invoice_ts, cases AS total_cases, received_ts,
    count(*) OVER (PARTITION BY invoice_no) AS versions
FROM known_invoices
WHERE invoice_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY received_ts DESC NULLS LAST, seq DESC) = 1
