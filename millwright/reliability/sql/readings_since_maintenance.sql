-- uses: silver_sensor, dated_logs
SELECT reading_id, r.machine_id, "timestamp", log_id AS last_log_id, issue_type AS last_issue_type,
       epoch("timestamp" - maintenance_date) / 3600 AS hours_since
FROM silver_sensor r
LEFT JOIN dated_logs l ON l.machine_id = r.machine_id AND maintenance_date <= "timestamp"
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY maintenance_date DESC, log_id DESC) = 1
