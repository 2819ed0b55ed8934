-- uses: silver_maintenance
SELECT * FROM silver_maintenance WHERE machine_id IS NOT NULL AND maintenance_date IS NOT NULL
