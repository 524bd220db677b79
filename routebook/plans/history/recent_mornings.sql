-- The last four mornings' runs, each seeing only what had arrived.
SELECT
    run_ts AS run_id, run_ts, expected_day,
    run_ts - INTERVAL 144 HOUR AS first_ts, TIMESTAMP 'infinity' AS last_ts, run_ts AS arrived_by
FROM (VALUES
    (TIMESTAMP '2024-01-27 08:00:00', DATE '2024-01-26'),
    (TIMESTAMP '2024-01-28 08:00:00', DATE '2024-01-26'),
    (TIMESTAMP '2024-01-29 08:00:00', DATE '2024-01-26'),
    (TIMESTAMP '2024-01-30 08:00:00', DATE '2024-01-29')
) mornings (run_ts, expected_day)
