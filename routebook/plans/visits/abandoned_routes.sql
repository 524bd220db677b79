-- uses: visit_log
WITH marked AS (
    SELECT
        *,
        served OR surveyed AS worked,
        NOT bool_or(served OR surveyed) OVER backwards AS is_left
    FROM visit_log
    WHERE territory IS NOT NULL AND stop_no IS NOT NULL
    WINDOW backwards AS (PARTITION BY territory, visit_day ORDER BY stop_no DESC, customer_id DESC)
)
SELECT
    territory, visit_day,
    CASE WHEN bool_or(worked) THEN 'ended_early' ELSE 'not_started' END AS kind,
    count(*) AS visits, count(*) FILTER (worked) AS worked_visits, count(*) FILTER (is_left) AS left_visits,
    first(customer_id ORDER BY stop_no, customer_id) FILTER (is_left) AS first_left_customer
FROM marked
GROUP BY territory, visit_day
HAVING left_visits >= 3
