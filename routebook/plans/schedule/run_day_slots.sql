-- uses: calendar_days
WITH run_days AS (
    SELECT CAST(d AS DATE) AS run_day, run_day - (CASE isodow(d) WHEN 1 THEN 3 WHEN 7 THEN 2 ELSE 1 END) AS expected_day
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days (d)
)
SELECT
    r.run_day, r.expected_day, coalesce(c.calendar_rows, 0) AS calendar_rows, c.day_of_week, c.phase,
    CASE
        WHEN c.day IS NULL THEN 'no_calendar_day'
        WHEN c.day_of_week IS NULL OR c.phase IS NULL THEN 'unknown_word'
        ELSE 'ok'
    END AS status
FROM run_days r
LEFT JOIN calendar_days c ON c.day = r.expected_day
