WITH spells AS (
  SELECT repo, outcome, date_trunc('week', created_at)::DATE AS first_week,
    if(outcome = 'open', DATE 'infinity', date_trunc('week', greatest(created_at, ended_at))::DATE)
      AS last_week
  FROM $pull_request_outcomes
), weeks AS (
  SELECT repo, first_week AS week_start FROM spells
  UNION SELECT repo, last_week FROM spells WHERE outcome != 'open'
)
SELECT repo, week_start,
  count(*) FILTER (first_week = week_start) AS opened,
  count(*) FILTER (last_week = week_start AND outcome = 'merged') AS merged,
  count(*) FILTER (last_week = week_start AND outcome = 'abandoned') AS abandoned,
  count(*) FILTER (first_week <= week_start AND last_week > week_start) AS still_open
FROM weeks JOIN spells USING (repo)
GROUP BY ALL
