SELECT repo, week_ts, churn, median(churn) OVER w AS baseline, churn / baseline AS ratio
FROM (SELECT *, additions + deletions AS churn FROM weekly_code_stats)
WHERE churn > 0
WINDOW w AS (PARTITION BY repo ORDER BY week_ts ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER w = 8 AND churn >= 10 * baseline
