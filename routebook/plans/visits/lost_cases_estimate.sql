-- uses: visit_log
WITH usual AS (
    SELECT
        customer_id, visit_day,
        avg(cases) OVER (PARTITION BY customer_id ORDER BY visit_day ROWS 2 PRECEDING) AS estimate
    FROM visit_log WHERE cases > 0
)
SELECT
    v.territory,
    v.visit_day - CAST((v.visit_day - DATE '2023-08-14') % 28 AS INTEGER) AS cycle_start,
    count(*) AS unserved_visits, count(u.estimate) AS estimated_visits, coalesce(sum(u.estimate), 0) AS lost_cases
FROM (FROM visit_log WHERE NOT served) v
ASOF LEFT JOIN usual u ON u.customer_id = v.customer_id AND v.visit_day > u.visit_day
GROUP BY 1, 2
