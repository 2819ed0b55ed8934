-- uses: judged_deliveries
WITH alerts AS (
    SELECT machine_id, "timestamp",
           "timestamp" > lag("timestamp") OVER (PARTITION BY machine_id ORDER BY "timestamp") + INTERVAL 8 HOURS
               AS opens
    FROM judged_deliveries
    WHERE is_flagged AND machine_id IS NOT NULL AND hours_off <= 72
)
SELECT machine_id, min("timestamp") AS started_at, max("timestamp") AS last_alert_at, count(*) AS alerts
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY machine_id ORDER BY "timestamp") AS incident FROM alerts)
GROUP BY machine_id, incident
