WITH times AS $old_times
SELECT 'pull_requests' AS table_name, id AS old_id, repo, number, title, '' AS person,
  NULL::VARCHAR AS state, created.instant AS happened_at, merged.instant AS merged_at,
  coalesce(review_count, 0) AS review_count
FROM old_pull_requests p
JOIN times created ON created.text = p.created_at AND created.instant IS NOT NULL
LEFT JOIN times merged ON merged.text = p.merged_at
UNION ALL
SELECT 'reviews', id, repo, pr_number, NULL, reviewer, '', instant, NULL, NULL
FROM old_reviews LEFT JOIN times ON text = submitted_at
