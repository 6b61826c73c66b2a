WITH reviewed AS (
  SELECT repo, pr_number AS number, count(*) AS reviews
  FROM (SELECT DISTINCT * FROM $qualifying_reviews)
  GROUP BY ALL
)
SELECT repo,
  count(*) FILTER (outcome = 'merged') AS merged_count,
  count(*) FILTER (outcome = 'abandoned') AS abandoned_count,
  count(*) FILTER (outcome = 'open') AS open_count,
  abandoned_count / nullif(merged_count + abandoned_count, 0) AS abandoned_share,
  avg(epoch(ended_at) - epoch(created_at)) FILTER (outcome = 'abandoned') / 3600
    AS hours_to_abandon,
  count(*) FILTER (outcome = 'abandoned' AND reviews IS NULL) AS abandoned_unreviewed,
  coalesce(sum(reviews) FILTER (outcome = 'abandoned'), 0)::BIGINT AS reviews_spent
FROM $pull_request_outcomes LEFT JOIN reviewed USING (repo, number)
GROUP BY repo
