-- uses: judged_deliveries, silver_machines
SELECT plant_location, date_trunc('hour', "timestamp") AS hour_start, count(*) AS deliveries,
       count(*) FILTER (is_flagged) AS flagged, avg(temperature) AS avg_temperature, max(vibration) AS max_vibration
FROM judged_deliveries
LEFT JOIN silver_machines USING (machine_id)
WHERE hours_off <= 72
GROUP BY ALL
