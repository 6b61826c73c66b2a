-- This and the other collected_* and merged_* parts load the relation `runs` of their caller.
SELECT * FROM $read_pull_request_pages JOIN runs USING (run_at)
WHERE complete AND created_at >= cutoff
