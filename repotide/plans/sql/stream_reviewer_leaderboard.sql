SELECT month,
  (row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, reviewer))::INTEGER AS position,
  reviewer, count(*) AS count
FROM (SELECT DISTINCT *, strftime(submitted_at, '%Y-%m') AS month FROM $human_reviews)
WHERE month IS NOT NULL
GROUP BY month, reviewer
QUALIFY position <= 10
