SELECT DISTINCT machine_id,
       nullif(machine_type, '') AS machine_type,
       nullif(plant_location, '') AS plant_location,
       coalesce(nullif(manufacturer, ''), 'Unknown') AS manufacturer,
       $parse_iso_time(install_date) AS install_date,
       update_id, changed_at
FROM machine_updates
