-- uses: dated_readings, dated_logs
WITH nearby AS (
    SELECT log_id, l.machine_id, issue_type, temperature, vibration, pressure,
           "timestamp" < maintenance_date AS is_before, "timestamp" > maintenance_date AS is_after
    FROM dated_logs l
    LEFT JOIN dated_readings r
      ON r.machine_id = l.machine_id
     AND "timestamp" BETWEEN maintenance_date - INTERVAL 48 HOURS AND maintenance_date + INTERVAL 48 HOURS
)
SELECT log_id, machine_id, issue_type,
       count(*) FILTER (is_before) AS readings_before, count(*) FILTER (is_after) AS readings_after,
       avg(temperature) FILTER (is_before) AS temperature_before,
       avg(temperature) FILTER (is_after) AS temperature_after,
       avg(vibration) FILTER (is_before) AS vibration_before, avg(vibration) FILTER (is_after) AS vibration_after,
       avg(pressure) FILTER (is_before) AS pressure_before, avg(pressure) FILTER (is_after) AS pressure_after
FROM nearby
GROUP BY ALL
