-- uses: gold_machine_health
WITH old_log AS (
    SELECT machine_id, maintenance_date, issue_type
    FROM silver_maintenance
    WHERE received_at < '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY maintenance_date DESC NULLS LAST, log_id DESC) = 1
), old_production AS (
    SELECT machine_id, count(*) FILTER (NOT units_reported) AS days, sum(units_produced)::BIGINT AS units
    FROM silver_production
    WHERE received_at < '2024-04-01'
    GROUP BY machine_id
)
SELECT machine_id,
       maintenance_date AS old_last_maintenance_date, last_maintenance_date AS new_last_maintenance_date,
       issue_type AS old_last_issue_type, last_issue_type AS new_last_issue_type,
       days AS old_downtime_days, downtime_days AS new_downtime_days,
       units AS old_lifetime_units_produced, lifetime_units_produced AS new_lifetime_units_produced
FROM gold_machine_health
LEFT JOIN old_log USING (machine_id)
LEFT JOIN old_production USING (machine_id)
WHERE maintenance_date IS DISTINCT FROM last_maintenance_date
   OR issue_type IS DISTINCT FROM last_issue_type
   OR days IS DISTINCT FROM downtime_days
