-- uses: lookback_runs as runs, worksheet_runs
SELECT
    run_id AS lookback_days, region,
    count(*) AS due,
    count(*) FILTER (outcome = 'Completed') AS completed,
    count(*) FILTER (outcome = 'Service Completed In Last 6 Days') AS recent,
    count(*) FILTER (outcome = 'Missed Stop') AS missed,
    due - completed - recent - missed AS explained
FROM worksheet_runs
GROUP BY run_id, region
