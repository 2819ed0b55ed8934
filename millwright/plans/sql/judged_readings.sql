-- uses: silver_sensor
SELECT *, coalesce(temperature > 90 OR vibration > 4.0 OR pressure > 150, false) AS is_flagged
FROM silver_sensor
