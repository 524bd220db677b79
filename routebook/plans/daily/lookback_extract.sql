-- uses: known_invoices, known_surveys
SELECT *, event_ts = TIMESTAMP '2024-01-29' AS at_expected_day
FROM (
    SELECT 'invoice' AS source, seq, customer_id, invoice_ts AS event_ts, cases AS total_cases, NULL AS reason
    FROM known_invoices WHERE invoice_ts <> TIMESTAMP '2024-01-30'
    UNION ALL
    SELECT 'survey', seq, customer_id, survey_ts, NULL, reason FROM known_surveys
)
WHERE event_ts >= TIMESTAMP '2024-01-24 08:00:00'
