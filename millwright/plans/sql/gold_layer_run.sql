-- uses: gold_machine_health, gold_maintenance_analytics, gold_production_analytics, gold_sensor_anomalies
SELECT 'machine_health' AS table_name, count(*) AS row_count, count(DISTINCT machine_id) AS machine_count
           FROM gold_machine_health
UNION ALL SELECT 'maintenance_analytics', count(*), count(DISTINCT machine_id) FROM gold_maintenance_analytics
UNION ALL SELECT 'production_analytics', count(*), count(DISTINCT machine_id) FROM gold_production_analytics
UNION ALL SELECT 'sensor_anomalies', count(*), count(DISTINCT machine_id) FROM gold_sensor_anomalies
