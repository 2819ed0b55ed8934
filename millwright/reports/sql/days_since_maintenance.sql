-- uses: latest_maintenance
SELECT machine_id, last_log_id, last_maintenance_date, last_issue_type,
       (DATE '2024-04-08' - last_maintenance_date::DATE)::INTEGER AS days_since_maintenance
FROM machines
LEFT JOIN latest_maintenance USING (machine_id)
