-- uses: known_invoices
WITH gaps AS (
    SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT customer_id, day FROM known_invoices WHERE is_sale AND day BETWEEN '2023-08-14' AND '2024-01-29'
    )
), planned AS (
    SELECT customer_id, count(DISTINCT (phase, day_of_week)) AS slots
    FROM stops WHERE phase BETWEEN 1 AND 4 AND day_of_week BETWEEN 1 AND 7 GROUP BY ALL
)
SELECT
    customer_id, count(*) AS sale_days, median(gap) AS median_gap, CAST(max(gap) AS INTEGER) AS longest_gap,
    CAST(coalesce(slots, 0) AS INTEGER) AS planned_slots, 28 / slots AS planned_gap
FROM gaps LEFT JOIN planned USING (customer_id)
GROUP BY customer_id, slots
HAVING count(*) >= 2
