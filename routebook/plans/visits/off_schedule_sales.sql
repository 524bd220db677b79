-- uses: visit_log, known_invoices
WITH unplanned AS (
    SELECT i.customer_id, i.day AS sale_day, count(*) AS invoices, CAST(sum(i.exact) AS DOUBLE) AS cases
    FROM known_invoices i
    ANTI JOIN visit_log v ON v.customer_id = i.customer_id AND v.visit_day = i.day
    WHERE i.is_sale AND i.day BETWEEN '2023-08-14' AND '2024-01-29'
    GROUP BY ALL
)
SELECT
    u.*, v.visit_day AS nearest_visit_day, CAST(u.sale_day - v.visit_day AS INTEGER) AS offset_days,
    v.served AS nearest_served
FROM unplanned u
LEFT JOIN visit_log v ON v.customer_id = u.customer_id AND v.visit_day BETWEEN u.sale_day - 6 AND u.sale_day + 6
QUALIFY row_number() OVER (
    PARTITION BY u.customer_id, u.sale_day ORDER BY abs(u.sale_day - v.visit_day), v.visit_day
) = 1
