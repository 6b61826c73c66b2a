SELECT response_id, position, run_at, repo,
  (record ->> 0)::BIGINT AS week_ts,
  (record ->> 1)::BIGINT AS additions,
  abs((record ->> 2)::BIGINT) AS deletions
FROM $records
WHERE source = 'code_frequency_pages'
