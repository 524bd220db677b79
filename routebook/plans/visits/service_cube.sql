-- uses: visit_log
SELECT
    CAST(grouping(region, channel, weekday) AS INTEGER) AS rolled_up, region, channel, weekday,
    count(*) AS visits,
    count(*) FILTER (v.served) AS served,
    count(*) FILTER (surveyed AND NOT v.served) AS surveyed_unserved,
    count(*) FILTER (v.served) / count(*) AS served_share,
    surveyed_unserved / nullif(count(*) FILTER (NOT v.served), 0) AS survey_compliance
FROM (SELECT *, CAST(dayofweek(visit_day) + 1 AS INTEGER) AS weekday FROM visit_log) v
GROUP BY CUBE (region, channel, weekday)
HAVING count(*) > 0
