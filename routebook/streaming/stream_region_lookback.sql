-- uses: known_invoices, home_stops
SELECT
    h.region, i.day - CAST(back AS INTEGER) AS window_start,
    count(*) AS invoices, count(*) FILTER (i.cases < 0) AS return_invoices, CAST(sum(i.exact) AS DOUBLE) AS net_cases
FROM known_invoices i LEFT JOIN home_stops h USING (customer_id), range(6) offsets (back)
WHERE i.day IS NOT NULL
GROUP BY 1, 2
