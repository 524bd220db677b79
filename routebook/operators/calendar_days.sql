-- Each listed date with the codes of its first calendar row.
SELECT
    CAST(calendar_ts AS DATE) AS day,
    count(*) OVER (PARTITION BY calendar_ts) AS calendar_rows,
    list_position(
        ['Sunday', 'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday'], day_name
    ) AS day_of_week,
    list_position(['One', 'Two', 'Three', 'Four'], phase_name) AS phase
FROM route_calendar
WHERE calendar_ts = date_trunc('day', calendar_ts)
QUALIFY row_number() OVER (PARTITION BY calendar_ts ORDER BY seq) = 1
