-- uses: dated_readings
SELECT machine_id, "timestamp"::DATE AS "day", count(*) AS readings,
       count(*) FILTER (received_at >= '2024-04-01') AS added_readings, count(*) FILTER (is_flagged) AS flagged,
       avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(pressure) AS avg_pressure,
       avg(rpm) AS avg_rpm
FROM dated_readings
GROUP BY ALL
