SELECT week_ts, repo, additions, deletions FROM weekly_code_stats ORDER BY week_ts, repo
