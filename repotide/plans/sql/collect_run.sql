WITH runs AS (SELECT * FROM $finished_runs ORDER BY run_at LIMIT 1)
SELECT * FROM $merged_totals
