WITH owners AS (
  SELECT DISTINCT split_part(repo, '/', 1) AS owner
  FROM (
    SELECT repo FROM pull_requests UNION SELECT repo FROM commits
    UNION SELECT repo FROM reviews UNION SELECT repo FROM weekly_code_stats
  )
),
owned_commits AS (SELECT *, split_part(repo, '/', 1) AS owner FROM commits),
merges AS (SELECT *, split_part(repo, '/', 1) AS owner FROM $pr_lead_times),
waits AS (SELECT *, split_part(repo, '/', 1) AS owner FROM $turnaround_by_repo),
-- Each list's entries, with the number to order them by and the most that the list shows.
lists(owner, report, section, label, value, place, longest) AS (
  SELECT owner, 'timeseries', 'weekly_commits', strftime(committed_at::TIMESTAMP, '%Y-W%W'),
    count(*)::DOUBLE, 0, NULL
  FROM owned_commits GROUP BY 1, 4
  UNION ALL
  SELECT split_part(repo, '/', 1), 'timeseries', 'reviewer_activity', reviewer, count(*), -count(*), 10
  FROM reviews GROUP BY 1, 4
  UNION ALL
  SELECT split_part(repo, '/', 1), 'contributors', section, name, count(*), -count(*), 20
  FROM $contributions GROUP BY 1, 3, 4
  UNION ALL
  SELECT owner, 'pr_distribution', 'buckets', bucket, count(*), min(lead_seconds), NULL
  FROM merges GROUP BY 1, 4
  UNION ALL
  SELECT owner, 'review_turnaround', 'repo', repo, avg_hours, 0, NULL FROM waits
  UNION ALL
  SELECT split_part(repo, '/', 1), 'code_churn', unnest(['additions', 'deletions']),
    strftime(to_timestamp(week_ts), '%Y-%m-%d'), unnest([sum(additions), sum(deletions)]), week_ts, NULL
  FROM weekly_code_stats GROUP BY 1, week_ts
)
SELECT owner, report, section,
  row_number() OVER (PARTITION BY owner, report, section ORDER BY place, label)::INTEGER AS position,
  label, value
FROM lists QUALIFY coalesce(position <= longest, true)
UNION ALL
SELECT owner, 'heatmap', 'cells', (24 * dayofweek(committed_at) + hour(committed_at) + 1)::INTEGER,
  '', count(*)
FROM owned_commits GROUP BY 1, 4
UNION ALL
SELECT owner, 'summary', 'pr_count', 1, '', count(repo)
FROM owners LEFT JOIN pull_requests ON owner = split_part(repo, '/', 1) GROUP BY owner
UNION ALL
SELECT owner, 'summary', 'commit_count', 1, '', count(repo)
FROM owners LEFT JOIN owned_commits USING (owner) GROUP BY owner
UNION ALL
SELECT owner, 'summary', 'avg_lead_time_hours', 1, '',
  coalesce(floor(sum(lead_seconds) / (360 * count(*)) + 0.5) / 10, 0)
FROM owners LEFT JOIN merges USING (owner) GROUP BY owner
UNION ALL
SELECT owner, 'review_turnaround', 'overall', 1, '',
  coalesce(floor(sum(round(avg_hours * 10)) / count(*) + 0.5) / 10, 0)
FROM owners LEFT JOIN waits USING (owner) GROUP BY owner
