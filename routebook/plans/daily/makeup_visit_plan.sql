-- uses: stop_worksheet, due_stops
WITH missed AS (
    SELECT
        customer_id, territory, region,
        (SELECT min(due_day) FROM due_stops d WHERE d.customer_id = w.customer_id AND due_day > '2024-01-29') AS next_due_day
    FROM stop_worksheet w
    WHERE outcome = 'Missed Stop' AND customer_id IS NOT NULL
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY territory ORDER BY next_due_day DESC NULLS FIRST, customer_id) AS priority
    FROM missed
), loads AS (
    SELECT territory, due_day, max(count(*)) OVER (PARTITION BY territory) - count(*) AS free
    FROM due_stops GROUP BY territory, due_day
), places AS (
    SELECT territory, due_day, row_number() OVER (PARTITION BY territory ORDER BY due_day) AS priority
    FROM loads, range(free)
    WHERE due_day BETWEEN '2024-01-30' AND '2024-02-05' AND isodow(due_day) <= 5
)
SELECT queued.*, CASE WHEN next_due_day IS NULL OR next_due_day > due_day THEN due_day END AS makeup_day
FROM queued LEFT JOIN places USING (territory, priority)
