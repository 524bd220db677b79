-- uses: stop_worksheet, known_invoices
WITH candidates AS (
    SELECT
        w.customer_id, w.region, w.territory, w.customer_name,
        coalesce(sum(i.exact) FILTER (i.day BETWEEN '2024-01-01' AND '2024-01-28'), 0) AS volume,
        max(i.day) FILTER (i.is_sale AND i.day < '2024-01-29') AS last_sale_day
    FROM stop_worksheet w
    LEFT JOIN known_invoices i USING (customer_id)
    WHERE w.outcome = 'Missed Stop' AND w.customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id, region,
    CAST(row_number() OVER (PARTITION BY region ORDER BY volume DESC, customer_id) AS INTEGER) AS call_rank,
    territory, customer_name, CAST(volume AS DOUBLE) AS cycle_cases, last_sale_day
FROM candidates
QUALIFY call_rank <= 25
