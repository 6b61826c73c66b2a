SELECT strftime(committed_at::TIMESTAMP, '%Y-W%W') AS week, count(*) AS count,
  count(run_at) AS new_count
FROM (
  SELECT * FROM (SELECT * FROM commits UNION ALL BY NAME SELECT * FROM $read_commit_pages)
  QUALIFY
    row_number() OVER (PARTITION BY sha ORDER BY run_at NULLS FIRST, response_id, position) = 1
)
GROUP BY week
