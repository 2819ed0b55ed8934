-- uses: machine_health_wide
SELECT machine_id, machine_type, plant_location, manufacturer, last_maintenance_date, last_issue_type,
       lifetime_units_produced, downtime_days, downtime_percentage, avg_temperature, avg_vibration, avg_pressure
FROM machine_health_wide
