WITH verdicts AS (
  SELECT repo, number, state FROM $qualified WHERE submitted_at <= merged_at
  QUALIFY row_number() OVER (
    PARTITION BY repo, number, reviewer
    ORDER BY state = 'COMMENTED', submitted_at DESC, state = 'APPROVED'
  ) = 1
), merges AS (
  SELECT repo, min(list_position(['CHANGES_REQUESTED', 'APPROVED', 'COMMENTED'], state)) AS class
  FROM $pr_lead_times LEFT JOIN verdicts USING (repo, number)
  GROUP BY repo, number
)
SELECT repo, count(*) AS merged_count,
  count(*) FILTER (class = 1) AS over_objection,
  count(*) FILTER (class = 2) AS approved,
  count(*) FILTER (class = 3) AS comments_only,
  count(*) FILTER (class IS NULL) AS unreviewed,
  approved / merged_count AS approved_share
FROM merges
GROUP BY repo
