-- uses: silver_sensor
SELECT machine_id, avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(pressure) AS avg_pressure
FROM silver_sensor
GROUP BY machine_id
