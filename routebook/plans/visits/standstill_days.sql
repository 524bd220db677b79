-- uses: visit_log
SELECT *, median(worked_share) OVER (PARTITION BY region) AS usual_share
FROM (
    SELECT
        region, visit_day, count(*) AS visits, count(*) FILTER (served OR surveyed) AS worked_visits,
        worked_visits / visits AS worked_share
    FROM visit_log
    GROUP BY region, visit_day
)
QUALIFY worked_share < usual_share * 0.5
