-- uses: known_invoices
SELECT
    customer_id, day AS sale_day,
    count(*) FILTER (invoice_ts = day) AS invoices,
    round_even(CAST(sum(exact) FILTER (invoice_ts = day) AS DOUBLE) * 100, 0) / 100 + 0::DOUBLE AS net_cases,
    CASE WHEN net_cases <> 0 THEN 1 ELSE 0 END AS positive_sale,
    count(*) FILTER (invoice_ts <> day) AS timed_invoices,
    CAST(coalesce(sum(exact) FILTER (invoice_ts <> day), 0) AS DOUBLE) AS timed_cases
FROM known_invoices
WHERE customer_id IS NOT NULL AND day IS NOT NULL
GROUP BY customer_id, day
