SELECT repo, coalesce(COLUMNS(* EXCLUDE (repo)), 0)::BIGINT
FROM (
  SELECT *
  FROM (
    SELECT repo, count(*) AS pr_count, count(merged_at) AS merged_count,
      sum(review_count) AS review_count_sum
    FROM $merged_pull_requests GROUP BY repo
  )
  FULL JOIN (SELECT repo, count(*) AS commit_count FROM $merged_commits GROUP BY repo) USING (repo)
  FULL JOIN (SELECT repo, count(*) AS review_rows FROM $merged_reviews GROUP BY repo) USING (repo)
  FULL JOIN (
    SELECT repo, count(*) AS week_rows, sum(additions) AS additions, sum(deletions) AS deletions
    FROM $merged_weekly_code_stats GROUP BY repo
  ) USING (repo)
)
