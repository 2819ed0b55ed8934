-- uses: silver_sensor, silver_maintenance, silver_production
SELECT table_name, machine_id, count(*) AS row_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (
    SELECT 'sensor' AS table_name, machine_id, received_at FROM silver_sensor
    UNION ALL SELECT 'maintenance', machine_id, received_at FROM silver_maintenance
    UNION ALL SELECT 'production', machine_id, received_at FROM silver_production
) facts
WHERE NOT EXISTS (SELECT 1 FROM machines WHERE machines.machine_id = facts.machine_id)
GROUP BY ALL
