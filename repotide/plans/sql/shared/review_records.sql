SELECT response_id, position, run_at, repo, pr_number,
  coalesce(record ->> '/user/login', 'unknown') AS reviewer,
  CASE WHEN regexp_full_match(record ->> 'submitted_at', time_pattern)
    THEN try_cast(record ->> 'submitted_at' AS TIMESTAMPTZ) END AS submitted_at,
  coalesce(record ->> 'state', '') AS state,
  CASE WHEN json_type(record, '/user/login') = 'NULL' THEN 'null_login'
       WHEN json_type(record, '/submitted_at') = 'NULL' THEN 'null_submitted_at'
       WHEN json_type(record, '/state') = 'NULL' THEN 'null_state' END AS reason
FROM $records
WHERE source = 'review_pages'
