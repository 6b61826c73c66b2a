SELECT repo, number,
  first(title ORDER BY run_at, response_id, position) AS title,
  last(author ORDER BY run_at, response_id, position) AS author,
  first(created_at ORDER BY run_at, response_id, position) AS created_at,
  last(merged_at ORDER BY run_at, response_id, position) AS merged_at,
  max(run_at) AS last_run_at, count(*) AS sightings
FROM $read_pull_request_pages
WHERE complete
GROUP BY repo, number
