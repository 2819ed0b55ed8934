-- uses: dated_readings
SELECT machine_id, grid_time,
       last(temperature ORDER BY "timestamp", reading_id) FILTER (temperature IS NOT NULL) AS temperature,
       last(vibration ORDER BY "timestamp", reading_id) FILTER (vibration IS NOT NULL) AS vibration,
       last(pressure ORDER BY "timestamp", reading_id) FILTER (pressure IS NOT NULL) AS pressure,
       epoch(grid_time - max("timestamp"))::BIGINT AS age_seconds
FROM (SELECT *, date_trunc('hour', "timestamp") + to_hours(unnest(range(8))) AS grid_time FROM dated_readings)
WHERE "timestamp" <= grid_time AND "timestamp" > grid_time - INTERVAL 6 HOURS
GROUP BY machine_id, grid_time
