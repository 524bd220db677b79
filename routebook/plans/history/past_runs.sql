-- One run for each past workday, on the next workday's morning. It sees no later invoice.
WITH workdays AS (
    SELECT CAST(d AS DATE) AS day
    FROM generate_series(DATE '2023-08-14', DATE '2024-01-29', INTERVAL 1 DAY) days (d)
    WHERE isodow(d) <= 5
)
SELECT
    day AS run_id, day AS expected_day,
    day + (CASE isodow(day) WHEN 5 THEN 3 ELSE 1 END) + INTERVAL 8 HOUR AS run_ts,
    run_ts - INTERVAL 144 HOUR AS first_ts, run_ts AS last_ts, TIMESTAMP 'infinity' AS arrived_by
FROM workdays
