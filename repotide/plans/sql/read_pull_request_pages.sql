SELECT *, number IS NOT NULL AND title IS NOT NULL AND created_at IS NOT NULL AS complete
FROM (
  SELECT response_id, position, run_at, repo,
    (record ->> 'number')::BIGINT AS number,
    record ->> 'title' AS title,
    coalesce(record ->> '/user/login', '') AS author,
    CASE WHEN regexp_full_match(record ->> 'created_at', time_pattern)
      THEN try_cast(record ->> 'created_at' AS TIMESTAMPTZ) END AS created_at,
    CASE WHEN regexp_full_match(record ->> 'merged_at', time_pattern)
      THEN try_cast(record ->> 'merged_at' AS TIMESTAMPTZ) END AS merged_at
  FROM $records
  WHERE source = 'pull_pages'
)
