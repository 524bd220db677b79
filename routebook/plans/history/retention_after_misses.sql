-- uses: past_kinds, known_invoices
WITH buyers AS (
    SELECT DISTINCT customer_id, (day - DATE '2023-08-14') // 28 AS cycle
    FROM known_invoices WHERE is_sale AND day >= '2023-08-14'
), members AS (
    SELECT
        customer_id, (expected_day - DATE '2023-08-14') // 28 AS cycle,
        CAST(least(count(*) FILTER (kind = 'missed'), 3) AS INTEGER) AS misses
    FROM past_kinds GROUP BY 1, 2
)
SELECT
    DATE '2023-08-14' + CAST(m.cycle * 28 AS INTEGER) AS cycle_start, misses,
    count(*) AS customers, count(again.cycle) AS retained, count(again.cycle) / count(*) AS retained_share
FROM members m
JOIN buyers USING (customer_id, cycle)
LEFT JOIN buyers again ON again.customer_id = m.customer_id AND again.cycle = m.cycle + 1
WHERE m.cycle < 5
GROUP BY 1, 2
