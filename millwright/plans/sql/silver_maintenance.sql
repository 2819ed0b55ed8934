-- uses: parsed_logs
SELECT *
FROM parsed_logs
QUALIFY row_number() OVER (
    PARTITION BY log_id ORDER BY received_at, maintenance_date, machine_id, issue_type, downtime_hours, notes) = 1
