-- uses: recent_mornings as runs, worksheet_runs
WITH marked AS (
    SELECT
        *,
        outcome IS DISTINCT FROM lag(outcome) OVER (PARTITION BY expected_day, customer_id ORDER BY run_ts) AS changed
    FROM worksheet_runs
)
SELECT
    expected_day, customer_id,
    last(territory ORDER BY run_ts) AS territory,
    last(net_cases ORDER BY run_ts) AS net_cases,
    last(service_status ORDER BY run_ts) AS service_status,
    last(outcome ORDER BY run_ts) AS outcome,
    first(outcome ORDER BY run_ts) AS first_outcome,
    max(run_ts) FILTER (changed) AS changed_ts
FROM marked
GROUP BY expected_day, customer_id
