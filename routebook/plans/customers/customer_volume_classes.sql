-- uses: known_invoices
WITH volumes AS (
    SELECT customer_id, sum(exact) AS volume FROM known_invoices
    WHERE customer_id IS NOT NULL AND day BETWEEN '2023-08-14' AND '2024-01-28'
    GROUP BY ALL HAVING volume > 0
), ranked AS (
    SELECT
        *, row_number() OVER by_volume AS volume_rank,
        sum(volume) OVER by_volume AS running, sum(volume) OVER () AS total
    FROM volumes
    WINDOW by_volume AS (ORDER BY volume DESC, customer_id)
)
SELECT
    customer_id, CAST(volume AS DOUBLE) AS cases, volume_rank,
    CAST(running AS DOUBLE) / CAST(total AS DOUBLE) AS running_share,
    CASE
        WHEN (running - volume) * 100 < total * 80 THEN 'A'
        WHEN (running - volume) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS volume_class
FROM ranked
