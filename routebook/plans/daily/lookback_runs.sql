-- The morning's run once for each lookback from 2 to 28 days.
-- uses: morning_run
SELECT m.* REPLACE (CAST(n AS INTEGER) AS run_id, run_ts - to_days(CAST(n AS INTEGER)) AS first_ts)
FROM morning_run m, range(2, 29) lookbacks (n)
