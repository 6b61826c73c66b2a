WITH upgraded AS $upgrade_old_store,
  all_reviews AS (
    SELECT repo, pr_number AS number FROM reviews
    UNION ALL
    SELECT o.repo, o.number FROM upgraded o
    ANTI JOIN reviews r ON r.repo = o.repo AND r.pr_number = o.number AND r.reviewer = o.person
      AND r.submitted_at IS NOT DISTINCT FROM o.happened_at
    WHERE table_name = 'reviews'
  )
SELECT repo, number,
  coalesce(o.title, c.title) AS title,
  coalesce(c.author, '') AS author,
  coalesce(o.happened_at, c.created_at) AS created_at,
  if(c.author IS NULL, o.merged_at, c.merged_at) AS merged_at,
  coalesce(c.review_count, o.review_count) AS review_count,
  CASE WHEN c.author IS NULL THEN 'old' WHEN old_id IS NULL THEN 'current' ELSE 'both' END
    AS origin,
  coalesce(n, 0) AS review_rows
FROM (SELECT * FROM upgraded WHERE table_name = 'pull_requests') o
FULL JOIN pull_requests c USING (repo, number)
LEFT JOIN (SELECT repo, number, count(*) AS n FROM all_reviews GROUP BY ALL) USING (repo, number)
