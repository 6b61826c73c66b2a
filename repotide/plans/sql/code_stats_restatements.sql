WITH per_run AS (
  SELECT * FROM $read_code_frequency_pages SEMI JOIN collection_runs USING (run_at)
  QUALIFY row_number() OVER (
    PARTITION BY run_at, repo, week_ts ORDER BY response_id DESC, position DESC
  ) = 1
)
SELECT repo, week_ts, run_at, additions, deletions,
  additions - lag(additions) OVER w AS additions_change,
  deletions - lag(deletions) OVER w AS deletions_change
FROM (SELECT * FROM weekly_code_stats UNION ALL BY NAME SELECT * FROM per_run)
WINDOW w AS (PARTITION BY repo, week_ts ORDER BY run_at NULLS FIRST)
QUALIFY additions_change <> 0 OR deletions_change <> 0
