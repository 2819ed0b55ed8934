-- uses: silver_sensor, silver_maintenance
WITH counts AS (
    SELECT 'sensor' AS table_name, (SELECT count(*) FROM sensor_readings) AS raw_rows,
           (SELECT count(*) FROM silver_sensor) AS silver_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS distinct_rows
    UNION ALL
    SELECT 'maintenance', (SELECT count(*) FROM maintenance_logs), (SELECT count(*) FROM silver_maintenance),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM maintenance_logs))
)
SELECT table_name, raw_rows, silver_rows, raw_rows - silver_rows AS removed_rows,
       removed_rows / nullif(raw_rows, 0) AS removed_share, raw_rows - distinct_rows AS exact_repeats
FROM counts
