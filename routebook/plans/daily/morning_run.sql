-- The run of one morning, which sees every invoice from its cutoff onward.
SELECT
    1 AS run_id, TIMESTAMP '2024-01-30 08:00:00' AS run_ts, DATE '2024-01-29' AS expected_day,
    run_ts - INTERVAL 144 HOUR AS first_ts, TIMESTAMP 'infinity' AS last_ts, TIMESTAMP 'infinity' AS arrived_by
