-- uses: known_surveys, known_invoices
SELECT customer_id, day AS conflict_day, reason, surveys, invoices, net_cases
FROM (
    SELECT customer_id, day, first(reason ORDER BY seq) AS reason, count(*) AS surveys
    FROM known_surveys WHERE reason IS NOT NULL GROUP BY ALL
)
JOIN (
    SELECT customer_id, day, count(*) AS invoices, CAST(sum(exact) AS DOUBLE) AS net_cases
    FROM known_invoices GROUP BY ALL
) USING (customer_id, day)
WHERE net_cases > 0
