SELECT *,
  CASE WHEN sha IS NULL THEN 'no_sha'
       WHEN author IS NULL THEN 'no_author_name'
       WHEN committed_at IS NULL THEN 'bad_author_date' END AS reason
FROM (
  SELECT response_id, position, run_at, repo,
    record ->> 'sha' AS sha,
    record ->> '/commit/author/name' AS author,
    CASE WHEN regexp_full_match(record ->> '/commit/author/date', time_pattern)
      THEN try_cast(record ->> '/commit/author/date' AS TIMESTAMPTZ) END AS committed_at,
    coalesce(record ->> '/commit/author/email', '') AS email,
    coalesce(record ->> '/author/login', '') AS login
  FROM $records
  WHERE source = 'commit_pages'
)
