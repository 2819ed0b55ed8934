-- uses: silver_machines, sensor_metrics, production_metrics, latest_maintenance
SELECT * EXCLUDE last_log_id, (downtime_days / total_production_records * 100)::DECIMAL(5, 2) AS downtime_percentage
FROM silver_machines
LEFT JOIN sensor_metrics USING (machine_id)
LEFT JOIN production_metrics USING (machine_id)
LEFT JOIN latest_maintenance USING (machine_id)
