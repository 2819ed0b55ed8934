-- uses: dated_readings
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY machine_id, channel ORDER BY "timestamp", reading_id)
              - row_number() OVER (PARTITION BY machine_id, channel, level ORDER BY "timestamp", reading_id) AS run
    FROM dated_readings UNPIVOT (level FOR channel IN (temperature, vibration, pressure, rpm))
)
SELECT machine_id, channel, first(reading_id ORDER BY "timestamp", reading_id) AS first_reading_id,
       level AS stuck_value,
       min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS readings
FROM runs
GROUP BY machine_id, channel, level, run
HAVING count(*) >= 5
