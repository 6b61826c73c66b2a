SELECT repo, kind, count(*) AS pr_count, count(merged_at) AS merged_count,
  count(turnaround_seconds) AS reviewed_count,
  avg(turnaround_seconds) / 3600 AS avg_turnaround_hours
FROM (
  SELECT *,
    CASE row_number() OVER (PARTITION BY repo, author ORDER BY created_at, number)
      WHEN 1 THEN 'first' ELSE 'later' END AS kind
  FROM pull_requests
  WHERE author <> '' AND NOT contains(lower(author), '[bot]')
)
LEFT JOIN $pr_turnaround USING (repo, number)
GROUP BY repo, kind
