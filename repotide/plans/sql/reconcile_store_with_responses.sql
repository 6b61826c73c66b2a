WITH runs AS (SELECT * FROM $finished_runs),
both_sides AS (
  SELECT 'pull_requests' AS table_name, 'pull_pages' AS source, repo || '#' || number AS id, repo,
    number::VARCHAR AS item, created_at AS dated, arrival,
    ['title', 'author', 'created_at', 'merged_at'] AS fields,
    [title, author, strftime(created_at, '%xT%XZ'), strftime(merged_at, '%xT%XZ')] AS texts
  FROM (
    SELECT * FROM pull_requests
    UNION ALL BY NAME
    SELECT *, (run_at, response_id, position) AS arrival
    FROM $read_pull_request_pages SEMI JOIN runs USING (run_at) WHERE complete
  )
  UNION ALL
  SELECT 'commits', 'commit_pages', sha, repo, sha, committed_at, arrival,
    ['author', 'committed_at'], [author, strftime(committed_at, '%xT%XZ')]
  FROM (
    SELECT * FROM commits
    UNION ALL BY NAME
    SELECT *, (run_at, response_id, position) AS arrival
    FROM $read_commit_pages SEMI JOIN runs USING (run_at)
  )
),
stored AS (SELECT * FROM both_sides WHERE arrival IS NULL),
seen AS (
  SELECT * FROM both_sides WHERE arrival IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY arrival DESC) = 1
),
reach AS (
  SELECT source, repo, min(cutoff) AS cutoff
  FROM $responses JOIN runs USING (run_at) WHERE records IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT table_name, stored.repo, stored.item, unnest(stored.fields) AS finding,
    unnest(stored.texts) AS stored_value, unnest(seen.texts) AS seen_value
  FROM stored JOIN seen USING (table_name, id)
)
WHERE stored_value IS DISTINCT FROM seen_value
UNION ALL
SELECT table_name, repo, item, 'not_stored', NULL, NULL
FROM seen ANTI JOIN stored USING (table_name, id)
UNION ALL
SELECT table_name, repo, item, 'not_listed', NULL, NULL
FROM (SELECT * FROM stored ANTI JOIN seen USING (table_name, id)) JOIN reach USING (source, repo)
WHERE dated >= cutoff
