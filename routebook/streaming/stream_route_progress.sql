-- uses: visit_log
SELECT
    territory, visit_day, count(*) AS visits,
    count(*) FILTER (v.served) AS served,
    count(*) FILTER (v.surveyed AND NOT v.served) AS surveyed_only,
    count(*) FILTER (NOT v.surveyed AND NOT v.served) AS open_visits
FROM visit_log v
GROUP BY territory, visit_day
