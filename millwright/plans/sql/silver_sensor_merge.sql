-- uses: parsed_readings, landing_sensor_records
SELECT *
FROM (
    SELECT * FROM parsed_readings
    UNION ALL
    SELECT reading_id, machine_id, $parse_time("timestamp"), $parse_number(temperature), $parse_number(vibration),
           $parse_number(pressure), $parse_number(rpm), received_at
    FROM landing_sensor_records
)
QUALIFY row_number() OVER (
    PARTITION BY reading_id ORDER BY received_at, "timestamp", machine_id, temperature, vibration, pressure, rpm) = 1
