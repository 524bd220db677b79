-- uses: known_invoices
WITH candidates AS (
    SELECT customer_id, min(day_of_week) AS planned_weekday
    FROM stops WHERE phase BETWEEN 1 AND 4 AND day_of_week BETWEEN 1 AND 7
    GROUP BY ALL HAVING count(DISTINCT day_of_week) = 1
), weekdays AS (
    SELECT
        customer_id, CAST(dayofweek(day) + 1 AS INTEGER) AS weekday, count(DISTINCT day) AS days,
        CAST(sum(count(DISTINCT day)) OVER (PARTITION BY customer_id) AS BIGINT) AS sale_days
    FROM known_invoices WHERE is_sale AND day BETWEEN '2023-08-14' AND '2024-01-29'
    GROUP BY 1, 2
)
SELECT customer_id, planned_weekday, weekday AS better_weekday, sale_days, days / sale_days AS better_share
FROM candidates JOIN weekdays USING (customer_id)
WHERE sale_days >= 6 AND 2 * days > sale_days AND weekday <> planned_weekday
