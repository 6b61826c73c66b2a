WITH spells AS (
  SELECT repo, merged_at IS NOT NULL AS is_merged,
    epoch(coalesce(merged_at, max(greatest(created_at, merged_at)) OVER ())) - epoch(created_at)
      AS seconds,
    greatest(ceil(seconds / 86400), 0)::BIGINT AS lasted
  FROM pull_requests
)
SELECT *, 1 - product(1 - merged / waiting) OVER (PARTITION BY repo ORDER BY days) AS merged_share
FROM (
  SELECT repo, days, count(*) AS waiting, count(*) FILTER (is_merged AND lasted = days) AS merged
  FROM (SELECT DISTINCT repo, lasted AS days FROM spells WHERE is_merged) JOIN spells USING (repo)
  WHERE lasted >= days
  GROUP BY repo, days
)
