SELECT reading_id, machine_id,
       $parse_time("timestamp") AS "timestamp",
       $parse_number(temperature) AS temperature,
       $parse_number(vibration) AS vibration,
       $parse_number(pressure) AS pressure,
       $parse_number(rpm) AS rpm,
       received_at
FROM sensor_readings
