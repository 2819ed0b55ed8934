-- uses: parsed_readings
SELECT *
FROM parsed_readings
QUALIFY row_number() OVER (
    PARTITION BY reading_id ORDER BY received_at, "timestamp", machine_id, temperature, vibration, pressure, rpm) = 1
