-- uses: known_invoices
SELECT
    r.seq AS return_seq, r.customer_id, r.invoice_ts AS return_ts,
    s.seq AS sale_seq, s.invoice_ts AS sale_ts, s.cases, r.day = s.day AS same_day
FROM known_invoices r
JOIN known_invoices s ON s.customer_id = r.customer_id AND s.cases = -r.cases
    AND s.invoice_ts BETWEEN r.invoice_ts - INTERVAL 144 HOUR AND r.invoice_ts
WHERE r.cases < 0 AND isfinite(r.cases)
QUALIFY row_number() OVER (PARTITION BY r.seq ORDER BY s.invoice_ts DESC, s.seq DESC) = 1
