-- uses: silver_maintenance
SELECT machine_id, log_id AS last_log_id, maintenance_date AS last_maintenance_date, issue_type AS last_issue_type
FROM silver_maintenance
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY maintenance_date DESC NULLS LAST, log_id DESC) = 1
