SELECT log_id, machine_id,
       $parse_time(maintenance_date) AS maintenance_date,
       nullif(issue_type, '') AS issue_type,
       coalesce($parse_number(downtime_hours), 0) AS downtime_hours,
       nullif(notes, '') AS notes,
       received_at
FROM maintenance_logs
