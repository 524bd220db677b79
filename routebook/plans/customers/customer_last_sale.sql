-- uses: home_stops, known_invoices
SELECT
    h.customer_id, i.invoice_ts AS last_sale_ts, i.cases AS last_sale_cases,
    CAST(DATE '2024-01-30' - i.day AS INTEGER) AS days_since
FROM home_stops h
LEFT JOIN (FROM known_invoices WHERE is_sale AND invoice_ts <= TIMESTAMP '2024-01-30 08:00:00') i USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY h.customer_id ORDER BY i.invoice_ts DESC, i.seq DESC) = 1
