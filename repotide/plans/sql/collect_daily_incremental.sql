WITH runs AS $finished_runs
SELECT * FROM $merged_totals
