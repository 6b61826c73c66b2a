SELECT repo, week_ts, additions, deletions
FROM (
  SELECT * FROM weekly_code_stats
  UNION ALL BY NAME
  SELECT * FROM $read_code_frequency_pages JOIN runs USING (run_at)
)
QUALIFY row_number() OVER (
  PARTITION BY repo, week_ts ORDER BY run_at DESC NULLS LAST, response_id DESC, position DESC
) = 1
