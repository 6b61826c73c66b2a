SELECT *, max(total_lines) OVER (PARTITION BY repo ORDER BY week_ts) AS peak_lines
FROM (
  SELECT repo, week_ts, additions - deletions AS net_lines,
    (sum(additions - deletions) OVER (PARTITION BY repo ORDER BY week_ts))::BIGINT AS total_lines
  FROM weekly_code_stats
)
