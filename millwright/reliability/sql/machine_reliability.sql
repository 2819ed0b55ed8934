-- uses: dated_logs
WITH logs AS (
    SELECT *, epoch(maintenance_date - lag(maintenance_date) OVER (PARTITION BY machine_id ORDER BY maintenance_date))
               AS gap,
           EXISTS (SELECT 1 FROM dated_logs e
                   WHERE e.machine_id = l.machine_id AND e.issue_type = l.issue_type
                     AND epoch(l.maintenance_date - e.maintenance_date) BETWEEN 1 AND 168 * 3600) AS is_repeat
    FROM dated_logs l
)
SELECT machine_id, count(*) AS events, avg(gap / 3600) FILTER (gap > 0) AS mean_hours_between,
       avg(downtime_hours) FILTER (downtime_hours > 0) AS mean_repair_hours,
       count(*) FILTER (is_repeat) AS repeat_repairs
FROM logs
GROUP BY machine_id
