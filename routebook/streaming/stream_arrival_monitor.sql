WITH arrivals AS (
    SELECT 'invoice' AS source, CAST(invoice_ts AS DATE) AS day, received_ts FROM invoices
    UNION ALL
    SELECT 'survey', CAST(survey_ts AS DATE), received_ts FROM surveys
)
SELECT
    source, date_trunc('hour', received_ts) AS received_hour,
    count(*) AS arrived,
    count(*) FILTER (day IS NULL) AS undated,
    count(*) FILTER (
        received_ts > day + (CASE isodow(day) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END) + INTERVAL 8 HOUR
    ) AS late,
    count(*) FILTER (day > CAST(received_ts AS DATE)) AS ahead
FROM arrivals
GROUP BY 1, 2
