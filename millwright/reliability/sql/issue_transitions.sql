-- uses: dated_logs
WITH successions AS (
    SELECT issue_type, lead(issue_type) OVER in_order AS next_issue_type,
           epoch(lead(maintenance_date) OVER in_order - maintenance_date) / 86400 AS days_between
    FROM dated_logs
    WHERE issue_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY machine_id ORDER BY maintenance_date, log_id)
)
SELECT issue_type, next_issue_type, count(*) AS repairs, avg(days_between) AS mean_days_between,
       count(*) / sum(count(*)) OVER (PARTITION BY issue_type) AS "share"
FROM successions
WHERE next_issue_type IS NOT NULL
GROUP BY issue_type, next_issue_type
