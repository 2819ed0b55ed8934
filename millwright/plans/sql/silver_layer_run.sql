-- uses: silver_machines, silver_sensor, silver_maintenance, silver_production
SELECT 'machines' AS table_name, (SELECT count(*) FROM machines) AS bronze_rows, count(*) AS silver_rows,
       count(DISTINCT machine_id) AS distinct_keys, count(*) - count(install_date) AS undated_rows
FROM silver_machines
UNION ALL
SELECT 'sensor', (SELECT count(*) FROM sensor_readings), count(*), count(DISTINCT reading_id),
       count(*) - count("timestamp")
FROM silver_sensor
UNION ALL
SELECT 'maintenance', (SELECT count(*) FROM maintenance_logs), count(*), count(DISTINCT log_id),
       count(*) - count(maintenance_date)
FROM silver_maintenance
UNION ALL
SELECT 'production', (SELECT count(*) FROM production_output), count(*), count(DISTINCT record_id),
       count(*) - count("date")
FROM silver_production
