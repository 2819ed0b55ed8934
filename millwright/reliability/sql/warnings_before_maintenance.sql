-- uses: dated_readings, dated_logs
SELECT log_id, l.machine_id, maintenance_date, issue_type, count(reading_id) AS readings,
       count(*) FILTER (is_flagged) AS warnings, min("timestamp") FILTER (is_flagged) AS first_warning_at,
       epoch(maintenance_date - first_warning_at) / 3600 AS lead_hours
FROM dated_logs l
LEFT JOIN dated_readings r
  ON r.machine_id = l.machine_id AND "timestamp" >= maintenance_date - INTERVAL 72 HOURS
      AND "timestamp" < maintenance_date
GROUP BY log_id, l.machine_id, maintenance_date, issue_type
