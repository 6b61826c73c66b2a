SELECT run_at, repo,
  run_at IN (SELECT run_at FROM collection_runs) AS finished,
  count(*) AS responses,
  count(*) FILTER (status = 403) AS rate_limited,
  count(size) AS good_pages,
  coalesce(sum(size), 0)::BIGINT AS records,
  count(DISTINCT request) FILTER (NOT answered AND source <> 'code_frequency_pages') AS lost_pages,
  count(*) FILTER (source = 'code_frequency_pages' AND size > 0) > 0 AS has_code_stats,
  max(saved_at) AS last_saved_at
FROM (
  SELECT run_at, repo, source, status, saved_at, len(records) AS size,
    concat_ws(' ', source, pr_number, page_no) AS request,
    count(records) OVER (PARTITION BY run_at, repo, source, pr_number, page_no) > 0 AS answered
  FROM $responses
)
GROUP BY run_at, repo
