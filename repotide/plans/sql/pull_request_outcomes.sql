WITH closed AS (
  SELECT p.repo, number, created_at, merged_at, count(pr_number) > 0 AS was_closed,
    coalesce(list(DISTINCT closed_at) FILTER (closed_at >= created_at), []) AS closings
  FROM pull_requests p
  LEFT JOIN pull_request_closures c ON c.repo = p.repo AND c.pr_number = p.number
  GROUP BY ALL
)
SELECT repo, number,
  CASE WHEN merged_at IS NOT NULL THEN 'merged' WHEN was_closed THEN 'abandoned' ELSE 'open' END
    AS outcome,
  created_at, ended_at,
  len([closing FOR closing IN closings IF closing < ended_at]) AS times_reopened
FROM (SELECT *, coalesce(merged_at, list_max(closings)) AS ended_at FROM closed)
