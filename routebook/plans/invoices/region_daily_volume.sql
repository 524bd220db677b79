-- uses: known_invoices, home_stops
WITH placed AS (
    SELECT h.region, i.day, i.exact FROM known_invoices i LEFT JOIN home_stops h USING (customer_id)
    WHERE i.day BETWEEN '2023-08-14' AND '2024-01-29'
), grid AS (
    SELECT region, CAST(d AS DATE) AS sale_day
    FROM (SELECT DISTINCT region FROM placed),
        generate_series(DATE '2023-08-14', DATE '2024-01-29', INTERVAL 1 DAY) days (d)
), daily AS (
    SELECT
        g.region, g.sale_day, count(p.day) AS invoices,
        coalesce(sum(exact) FILTER (exact > 0), 0) AS sold, coalesce(sum(-exact) FILTER (exact < 0), 0) AS returned
    FROM grid g LEFT JOIN placed p ON p.region IS NOT DISTINCT FROM g.region AND p.day = g.sale_day
    GROUP BY ALL
)
SELECT
    region, sale_day, invoices, CAST(sold AS DOUBLE) AS sold_cases, CAST(returned AS DOUBLE) AS returned_cases,
    CAST(sold - returned AS DOUBLE) AS net_cases,
    CAST(sum(sold - returned) OVER in_cycle AS DOUBLE) AS cycle_net_cases,
    CAST(lag(sold - returned, 28) OVER (PARTITION BY region ORDER BY sale_day) AS DOUBLE) AS prior_net_cases
FROM daily
WINDOW in_cycle AS (PARTITION BY region, (sale_day - DATE '2023-08-14') // 28 ORDER BY sale_day)
