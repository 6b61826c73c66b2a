WITH r AS (SELECT DISTINCT * RENAME (pr_number AS number) FROM reviews)
SELECT repo, issue, count(*) AS affected
FROM (
  SELECT repo, 'orphan_review' AS issue FROM r ANTI JOIN pull_requests USING (repo, number)
  UNION ALL SELECT repo, 'undated_review' FROM r WHERE submitted_at IS NULL
  UNION ALL SELECT repo, 'review_before_creation' FROM r JOIN pull_requests USING (repo, number)
    WHERE submitted_at < created_at
  UNION ALL SELECT repo, 'merged_before_creation' FROM pull_requests WHERE merged_at < created_at
  UNION ALL SELECT repo, 'unknown_author' FROM pull_requests WHERE author = ''
  UNION ALL SELECT repo, 'review_count_mismatch' FROM pull_requests p
    WHERE review_count <> (SELECT count(*) FROM r WHERE r.repo = p.repo AND r.number = p.number)
  UNION ALL SELECT repo, 'empty_commit_author' FROM commits WHERE author = ''
  UNION ALL SELECT repo, 'unset_commit_clock' FROM commits WHERE epoch(committed_at) <= 0
  UNION ALL SELECT repo, 'misaligned_week' FROM weekly_code_stats
    WHERE strftime(to_timestamp(week_ts), '%a %H:%M:%S') <> 'Sun 00:00:00'
)
GROUP BY repo, issue
