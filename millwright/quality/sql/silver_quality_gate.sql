-- uses: silver_machines, silver_sensor, silver_maintenance, silver_production
WITH facts AS (
    SELECT 'sensor' AS table_name, reading_id AS row_id, machine_id, received_at, "timestamp" AS instant,
           least(vibration, pressure, rpm) AS lowest, false AS excess
    FROM silver_sensor
    UNION ALL
    SELECT 'maintenance', log_id, machine_id, received_at, maintenance_date, downtime_hours, false
    FROM silver_maintenance
    UNION ALL
    SELECT 'production', record_id, machine_id, received_at, "date"::TIMESTAMP, least(units_produced, defect_count),
           units_reported AND defect_count > units_produced
    FROM silver_production
)
SELECT table_name, row_id, facts.machine_id, received_at,
       concat_ws(',', if(instant < install_date, 'before_install', NULL), if(excess, 'excess_defects', NULL),
                 if(instant > received_at, 'future', NULL), if(lowest < 0, 'negative', NULL),
                 if(instant IS NULL, 'undated', NULL), if(register.machine_id IS NULL, 'unknown_machine', NULL)) AS faults
FROM facts
LEFT JOIN silver_machines AS register ON register.machine_id = facts.machine_id
WHERE faults <> ''
