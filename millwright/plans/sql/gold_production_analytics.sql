-- uses: silver_machines, daily_production
SELECT machine_id, "date", units_produced, defect_count,
       TRY_CAST(CASE WHEN units_produced = 0 THEN 0 ELSE defect_count / units_produced * 100 END AS DECIMAL(5, 2))
           AS defect_rate,
       machine_type, plant_location
FROM daily_production
LEFT JOIN silver_machines USING (machine_id)
