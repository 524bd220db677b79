-- uses: stop_worksheet
SELECT
    CASE grouping(region, district, territory)
        WHEN 0 THEN 'territory' WHEN 1 THEN 'district' WHEN 3 THEN 'region' ELSE 'total'
    END AS level,
    region, district, territory,
    count(*) AS due,
    count(*) FILTER (outcome = 'Completed') AS completed,
    count(*) FILTER (outcome = 'Service Completed In Last 6 Days') AS recent,
    count(*) FILTER (outcome = 'Missed Stop') AS missed,
    due - completed - recent - missed AS explained,
    missed / due AS missed_share,
    CAST(coalesce(sum(CAST(net_cases AS DECIMAL(18, 2))), 0) AS DOUBLE) AS net_cases
FROM stop_worksheet
GROUP BY ROLLUP (region, district, territory)
HAVING count(*) > 0
