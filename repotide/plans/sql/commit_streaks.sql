WITH days AS (
  SELECT *, day - lag(day) OVER (PARTITION BY author ORDER BY day) - 1 AS gap
  FROM (SELECT DISTINCT author, committed_at::DATE AS day FROM commits)
), streaks AS (
  SELECT *,
    max(day) FILTER (gap IS DISTINCT FROM 0) OVER (PARTITION BY author ORDER BY day) AS began
  FROM days
)
SELECT author, count(*) AS active_days, max(day - began) + 1 AS longest_streak,
  first(began ORDER BY day - began DESC, began) AS streak_start,
  coalesce(max(gap), 0) AS longest_break
FROM streaks
GROUP BY author
