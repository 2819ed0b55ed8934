-- uses: dated_readings
WITH runs AS (
    SELECT *, lead("timestamp") OVER in_order AS next_time,
           row_number() OVER in_order
           - row_number() OVER (PARTITION BY machine_id, is_flagged ORDER BY "timestamp", reading_id) AS run
    FROM dated_readings
    WINDOW in_order AS (PARTITION BY machine_id ORDER BY "timestamp", reading_id)
)
SELECT machine_id, first(reading_id ORDER BY "timestamp", reading_id) AS first_reading_id,
       min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS readings,
       max(temperature) AS max_temperature, max(vibration) AS max_vibration, max(pressure) AS max_pressure,
       last(next_time ORDER BY "timestamp", reading_id) AS recovered_at
FROM runs
WHERE is_flagged
GROUP BY machine_id, run
