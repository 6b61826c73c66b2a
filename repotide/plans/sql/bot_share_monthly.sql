SELECT activity, coalesce(strftime(happened_at, '%Y-%m'), 'undated') AS month, count(*) AS total,
  count(*) FILTER (contains(lower(name), '[bot]')) AS bot_count,
  count(DISTINCT name) FILTER (contains(lower(name), '[bot]')) AS bot_names,
  bot_count / total AS bot_share
FROM (
  SELECT 'commits' AS activity, author AS name, committed_at AS happened_at FROM commits
  UNION ALL SELECT 'prs', author, created_at FROM pull_requests
  UNION ALL SELECT 'reviews', reviewer, submitted_at FROM (SELECT DISTINCT * FROM reviews)
)
GROUP BY activity, month
