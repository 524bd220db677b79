-- uses: visit_log, known_invoices
WITH visits AS (
    SELECT *, lead(visit_day) OVER (PARTITION BY customer_id ORDER BY visit_day) AS next_visit_day FROM visit_log
), waits AS (
    SELECT v.visit_day, v.customer_id, v.territory, v.next_visit_day, i.invoice_ts AS next_sale_ts, i.day
    FROM (SELECT *, CAST(visit_day AS TIMESTAMP) AS visit_ts FROM visits WHERE NOT served) v
    ASOF LEFT JOIN (FROM known_invoices WHERE is_sale AND invoice_ts <= TIMESTAMP '2024-01-30 08:00:00') i
        ON i.customer_id = v.customer_id AND v.visit_ts < i.invoice_ts
)
SELECT
    visit_day, customer_id, territory, next_sale_ts, CAST(day - visit_day AS INTEGER) AS wait_days, next_visit_day,
    day IS NOT NULL AND (next_visit_day IS NULL OR day < next_visit_day) AS made_up
FROM waits
