SELECT repo, source, pr_number, page_no, last_success_at, count(DISTINCT run_at) AS failed_runs,
  last(status ORDER BY run_at, response_id) AS last_status,
  last(
    CASE
      WHEN status = 202 THEN 'not_ready'
      WHEN status = 403 THEN 'rate_limited'
      WHEN status <> 200 THEN 'bad_status'
      WHEN records IS NULL THEN 'bad_body'
      ELSE 'no_weeks'
    END
    ORDER BY run_at, response_id
  ) AS reason
FROM (
  SELECT *,
    max(run_at) FILTER (
      if(source = 'code_frequency_pages',
         len(records) > 0 OR (status = 204 AND is_last_try),
         records IS NOT NULL)
    ) OVER (PARTITION BY repo, source, pr_number, page_no) AS last_success_at
  FROM (
    SELECT * EXCLUDE (body),
      response_id = max(response_id) OVER (PARTITION BY run_at, repo, source) AS is_last_try
    FROM $responses
  )
)
WHERE last_success_at IS NULL OR run_at > last_success_at
GROUP BY ALL
