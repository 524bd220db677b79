-- uses: past_kinds
WITH weeks AS (
    SELECT
        territory, CAST(date_trunc('week', expected_day) AS DATE) AS week_start, region,
        count(*) AS due,
        count(*) FILTER (kind = 'completed') AS completed,
        count(*) FILTER (kind = 'recent') AS recent,
        count(*) FILTER (kind = 'missed') AS missed,
        count(*) FILTER (kind = 'explained') AS explained
    FROM past_kinds
    GROUP BY ALL
)
SELECT
    *,
    missed / due AS missed_share,
    sum(missed) OVER four_weeks / sum(due) OVER four_weeks AS missed_share_4w,
    rank() OVER (PARTITION BY region, week_start ORDER BY missed / due DESC) AS region_rank
FROM weeks
WINDOW four_weeks AS (
    PARTITION BY territory ORDER BY week_start RANGE BETWEEN INTERVAL 21 DAY PRECEDING AND CURRENT ROW
)
