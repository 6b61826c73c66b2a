-- `upto` is the run whose digest it is. Stored rows have no run, and count for all of them.
WITH runs AS (SELECT * FROM $finished_runs),
digests AS (SELECT run_at AS upto FROM runs),
prs AS (SELECT * FROM pull_requests UNION ALL BY NAME SELECT * FROM $collected_pull_requests),
listed_commits AS (SELECT * FROM commits UNION ALL BY NAME SELECT * FROM $collected_commits),
review_rows AS (
  SELECT reviewer FROM reviews
  UNION ALL BY NAME
  SELECT reviewer, run_at FROM $read_review_pages r
  SEMI JOIN prs p ON p.run_at = r.run_at AND p.repo = r.repo AND p.number = r.pr_number
),
lead_times AS (
  SELECT upto,
    epoch(last(merged_at ORDER BY run_at NULLS FIRST, response_id, position))
    - epoch(first(created_at ORDER BY run_at NULLS FIRST, response_id, position)) AS seconds
  FROM digests LEFT JOIN prs ON coalesce(run_at <= upto, true)
  GROUP BY upto, repo, number
),
weeks AS (
  SELECT upto, strftime(committed_at::TIMESTAMP, '%Y-W%W') AS week, count(*) AS n
  FROM digests JOIN (
    SELECT * FROM listed_commits
    QUALIFY row_number() OVER (PARTITION BY sha ORDER BY run_at NULLS FIRST, response_id, position) = 1
  ) ON coalesce(run_at <= upto, true)
  GROUP BY upto, week
  QUALIFY row_number() OVER (PARTITION BY upto ORDER BY week DESC) <= 3
)
SELECT upto AS run_at, 'prs_collected' AS section, 1 AS position, '' AS label,
  (SELECT count(*) FROM prs WHERE prs.run_at = upto)::DOUBLE AS value
FROM digests
UNION ALL
SELECT upto, 'commits_collected', 1, '', (SELECT count(*) FROM listed_commits WHERE run_at = upto)
FROM digests
UNION ALL
SELECT upto, 'avg_lead_time_hours', 1, '',
  coalesce(printf('%.1f', sum(seconds) / (3600 * count(seconds)))::DOUBLE, 0)
FROM lead_times GROUP BY upto
UNION ALL
SELECT upto, 'top_reviewers',
  row_number() OVER (PARTITION BY upto ORDER BY count(*) DESC, reviewer)::INTEGER AS place,
  reviewer, count(*)
FROM digests JOIN review_rows ON coalesce(run_at <= upto, true)
GROUP BY upto, reviewer QUALIFY place <= 3
UNION ALL
SELECT upto, 'latest_weeks', row_number() OVER (PARTITION BY upto ORDER BY week)::INTEGER, week, n
FROM weeks
