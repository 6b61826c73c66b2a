SELECT row_number() OVER (ORDER BY week_ts, repo) AS position, * FROM $ordered_weekly_stats
