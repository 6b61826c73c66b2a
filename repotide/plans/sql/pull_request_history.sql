WITH sightings AS (
  SELECT * FROM $read_pull_request_pages SEMI JOIN collection_runs USING (run_at)
  WHERE complete
  QUALIFY row_number() OVER (
    PARTITION BY run_at, repo, number ORDER BY response_id DESC, position DESC
  ) = 1
), starts AS (
  SELECT * FROM sightings
  WINDOW w AS (PARTITION BY repo, number ORDER BY run_at)
  QUALIFY title IS DISTINCT FROM lag(title) OVER w OR author IS DISTINCT FROM lag(author) OVER w
    OR merged_at IS DISTINCT FROM lag(merged_at) OVER w
)
SELECT repo, number, (row_number() OVER v)::INTEGER AS version, title, author, merged_at,
  run_at AS valid_from, lead(run_at) OVER v AS valid_to
FROM starts
WINDOW v AS (PARTITION BY repo, number ORDER BY run_at)
