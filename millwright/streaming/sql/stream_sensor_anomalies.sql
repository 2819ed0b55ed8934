-- uses: judged_deliveries, silver_machines
SELECT DISTINCT machine_id, reading_id, "timestamp", temperature, vibration, pressure,
       'potential_fault_detected' AS anomaly_flag, machine_type
FROM judged_deliveries
LEFT JOIN silver_machines USING (machine_id)
WHERE is_flagged
