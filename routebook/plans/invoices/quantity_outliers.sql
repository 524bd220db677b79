WITH orders AS (
    FROM invoices WHERE customer_id IS NOT NULL AND isfinite(total_cases) AND total_cases > 0
), usual AS (
    SELECT customer_id, count(*) AS orders, list(total_cases ORDER BY total_cases)[(count(*) + 1) // 2] AS usual_cases
    FROM orders GROUP BY customer_id
)
SELECT o.seq, customer_id, o.invoice_ts, o.total_cases, u.orders, u.usual_cases, o.total_cases / u.usual_cases AS ratio
FROM orders o JOIN usual u USING (customer_id)
WHERE u.orders >= 8 AND ratio > 20
