SELECT repo, (cell // 24)::INTEGER AS dow, (cell % 24)::INTEGER AS hour, coalesce(n, 0) AS count,
  coalesce(0.15 + 0.85::DOUBLE * n / max(n) OVER (PARTITION BY repo), 0.05) AS intensity
FROM (SELECT repo, unnest(range(168)) AS cell FROM commits GROUP BY repo)
LEFT JOIN (
  SELECT repo, dayofweek(committed_at) * 24 + hour(committed_at) AS cell, count(*) AS n
  FROM commits GROUP BY ALL
) USING (repo, cell)
