-- uses: silver_machines, maintenance_metrics
SELECT * EXCLUDE (manufacturer, install_date)
FROM silver_machines
LEFT JOIN maintenance_metrics USING (machine_id)
