SELECT * FROM $read_commit_pages JOIN runs USING (run_at) WHERE committed_at >= cutoff
