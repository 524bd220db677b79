-- uses: morning_run as runs, worksheet_runs
SELECT * EXCLUDE (run_id, run_ts) FROM worksheet_runs
