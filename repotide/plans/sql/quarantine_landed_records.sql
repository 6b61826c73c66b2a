SELECT * FROM (
  SELECT source, response_id, 0 AS position, run_at, repo,
    CASE status WHEN 202 THEN 'not_ready' WHEN 200 THEN 'bad_body' ELSE 'bad_status' END AS reason
  FROM $responses WHERE records IS NULL
  UNION ALL
  SELECT 'pull_pages', response_id, position, run_at, repo,
    CASE WHEN number IS NULL THEN 'no_number' WHEN title IS NULL THEN 'no_title'
         WHEN created_at IS NULL THEN 'bad_created_at' END
  FROM $read_pull_request_pages
  UNION ALL
  SELECT 'commit_pages', response_id, position, run_at, repo, reason FROM $commit_records
  UNION ALL
  SELECT 'review_pages', response_id, position, run_at, repo, reason FROM $review_records
)
WHERE reason IS NOT NULL
