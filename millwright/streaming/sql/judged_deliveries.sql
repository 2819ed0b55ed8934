-- uses: parsed_readings
SELECT *, coalesce(temperature > 90 OR vibration > 4.0 OR pressure > 150, false) AS is_flagged,
       abs(epoch_us(received_at) - epoch_us("timestamp")) / 3600e6 AS hours_off
FROM parsed_readings
