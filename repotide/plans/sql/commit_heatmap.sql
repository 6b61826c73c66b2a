SELECT dayofweek(committed_at)::INTEGER AS dow, hour(committed_at)::INTEGER AS hour,
  count(*) AS count
FROM commits
GROUP BY ALL
