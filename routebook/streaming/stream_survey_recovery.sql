-- uses: known_surveys, known_invoices
SELECT v.seq, v.customer_id, v.survey_ts, v.reason, i.invoice_ts AS recovered_ts, i.cases AS recovered_cases
FROM known_surveys v
LEFT JOIN (FROM known_invoices WHERE cases > 0) i ON i.customer_id = v.customer_id
    AND i.invoice_ts > v.survey_ts AND i.invoice_ts <= v.survey_ts + INTERVAL 144 HOUR
WHERE v.customer_id IS NOT NULL AND v.survey_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY i.invoice_ts, i.seq) = 1
