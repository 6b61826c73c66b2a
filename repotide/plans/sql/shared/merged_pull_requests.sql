SELECT repo, number,
  first(title ORDER BY arrival) AS title,
  last(author ORDER BY arrival) AS author,
  first(created_at ORDER BY arrival) AS created_at,
  last(merged_at ORDER BY arrival) AS merged_at,
  last(review_count ORDER BY arrival) AS review_count
FROM (
  SELECT *, [0] AS arrival FROM pull_requests
  UNION ALL BY NAME
  SELECT p.*, coalesce(n, 0) AS review_count, [1, epoch(run_at), response_id, position] AS arrival
  FROM $collected_pull_requests p
  LEFT JOIN (
    SELECT run_at, repo, pr_number AS number, count(*) AS n FROM $review_records GROUP BY ALL
  ) USING (run_at, repo, number)
)
GROUP BY repo, number
