-- uses: visit_log
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY customer_id ORDER BY visit_day)
            - row_number() OVER (PARTITION BY customer_id, served ORDER BY visit_day) AS island,
        max(visit_day) OVER (PARTITION BY customer_id) AS final_day
    FROM visit_log
)
SELECT
    customer_id, min(visit_day) AS first_day, max(visit_day) AS last_day,
    count(*) AS visits, count(*) FILTER (surveyed) AS surveyed_visits,
    last(territory ORDER BY visit_day) AS territory, max(visit_day) = max(final_day) AS ongoing
FROM numbered
WHERE NOT served
GROUP BY customer_id, island
HAVING count(*) >= 3
