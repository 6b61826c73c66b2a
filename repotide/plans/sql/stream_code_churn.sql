WITH runs AS (SELECT DISTINCT run_at FROM code_frequency_pages)
SELECT week_ts, strftime(to_timestamp(week_ts), '%Y-%m-%d') AS week,
  sum(additions)::BIGINT AS additions, sum(deletions)::BIGINT AS deletions, count(*) AS repo_count
FROM $merged_weekly_code_stats
GROUP BY week_ts
