WITH listings AS (
  SELECT DISTINCT repo, sha,
    first_value(repo) OVER (PARTITION BY sha ORDER BY run_at, response_id, position) AS first_repo
  FROM $read_commit_pages
), credited AS (
  SELECT l.repo, coalesce(c.repo, first_repo) AS credited_repo,
    count(*) OVER (PARTITION BY l.repo) AS listed_commits
  FROM listings l LEFT JOIN commits c USING (sha)
)
SELECT repo, credited_repo, count(*) AS shared_commits, listed_commits,
  count(*) / listed_commits AS share
FROM credited
WHERE repo <> credited_repo
GROUP BY repo, credited_repo, listed_commits
