-- uses: visit_log
WITH timed AS (
    SELECT *, visit_day + (CASE isodow(visit_day) WHEN 5 THEN 3 ELSE 1 END) + INTERVAL 8 HOUR AS run_ts FROM visit_log
)
SELECT
    v.visit_day, v.customer_id, v.territory, v.run_ts,
    min(i.received_ts) AS first_received_ts,
    (epoch_us(min(i.received_ts)) - epoch_us(v.run_ts)) // 3600000000 AS hours_late,
    v.cases
FROM timed v
JOIN invoices i ON i.customer_id = v.customer_id AND i.invoice_ts = v.visit_day
GROUP BY v.visit_day, v.customer_id, v.territory, v.run_ts, v.cases
HAVING bool_and(coalesce(i.received_ts > v.run_ts, false))
