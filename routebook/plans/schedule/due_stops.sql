-- uses: calendar_days, first_territories
WITH due AS (
    SELECT c.day AS due_day, s.*, count(*) OVER (PARTITION BY c.day, s.customer_id) AS stop_rows
    FROM calendar_days c JOIN stops s USING (phase, day_of_week)
    WHERE c.day BETWEEN '2024-01-29' AND '2024-02-25'
    QUALIFY row_number() OVER (PARTITION BY c.day, s.customer_id ORDER BY s.seq) = 1
)
SELECT
    d.due_day, d.customer_id, d.territory, t.region, d.customer_name, d.stop_rows,
    row_number() OVER (PARTITION BY d.due_day, d.territory ORDER BY d.stop_no NULLS LAST, d.seq) AS call_order
FROM due d
LEFT JOIN first_territories t ON t.territory IS NOT DISTINCT FROM d.territory
