-- Step 0 is the store as it was, and step n the store after the n-th run.
WITH runs AS (
  SELECT *, row_number() OVER (ORDER BY run_at) AS arrived FROM $finished_runs
), steps AS (
  SELECT *, unnest(generate_series(arrived, (SELECT count(*) FROM runs))) AS step
  FROM (
    SELECT *, 0 AS arrived FROM pull_requests
    UNION ALL BY NAME SELECT *, 0 AS arrived FROM commits
    UNION ALL BY NAME SELECT * FROM $collected_pull_requests
    UNION ALL BY NAME SELECT * FROM $collected_commits
  )
), figures AS (
  SELECT step, repo, count(number) AS pr_count, count(seconds) AS merged_count,
    count(sha) AS commit_count, coalesce(sum(seconds), 0)::BIGINT AS lead_seconds
  FROM (
    SELECT step, repo, number,
      epoch(last(merged_at ORDER BY arrived, response_id, position))
        - epoch(first(created_at ORDER BY arrived, response_id, position)) AS seconds
    FROM steps WHERE number IS NOT NULL GROUP BY step, repo, number
    UNION ALL BY NAME
    SELECT step, first(repo ORDER BY arrived, response_id, position) AS repo, sha
    FROM steps WHERE sha IS NOT NULL GROUP BY step, sha
  )
  GROUP BY step, repo
)
SELECT run_at, repo, pr_count, merged_count, commit_count, lead_seconds
FROM figures LEFT JOIN runs ON arrived = step
QUALIFY step > 0 AND [pr_count, merged_count, commit_count, lead_seconds] IS DISTINCT FROM
  lag([pr_count, merged_count, commit_count, lead_seconds]) OVER (PARTITION BY repo ORDER BY step)
