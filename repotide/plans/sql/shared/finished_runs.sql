SELECT run_at, run_at - to_hours(24 * lookback_days) AS cutoff FROM collection_runs
