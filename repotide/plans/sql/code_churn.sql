SELECT (row_number() OVER (ORDER BY week_ts))::INTEGER AS position,
  strftime(to_timestamp(week_ts), '%Y-%m-%d') AS week,
  sum(additions)::BIGINT AS additions, sum(deletions)::BIGINT AS deletions
FROM weekly_code_stats
GROUP BY week_ts
