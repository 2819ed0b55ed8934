-- uses: parsed_readings
SELECT machine_id, reading_id, "timestamp", temperature, vibration, pressure,
       count(*) OVER machine AS deliveries, max(received_at) OVER machine AS last_received_at,
       last_received_at < max(received_at) OVER () - INTERVAL 12 HOURS AS is_silent
FROM parsed_readings
WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW machine AS (PARTITION BY machine_id)
QUALIFY row_number() OVER (
    PARTITION BY machine_id
    ORDER BY "timestamp" DESC, reading_id DESC, received_at DESC,
             temperature DESC NULLS LAST, vibration DESC NULLS LAST, pressure DESC NULLS LAST) = 1
