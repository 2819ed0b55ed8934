-- uses: dated_readings, dated_logs, daily_production
WITH sensed AS (
    SELECT machine_id, "timestamp"::DATE AS "day", count(*) AS readings, count(*) FILTER (is_flagged) AS flagged,
           avg(temperature) AS avg_temperature, avg(vibration) AS avg_vibration, avg(pressure) AS avg_pressure
    FROM dated_readings
    GROUP BY ALL
), repaired AS (
    SELECT machine_id, maintenance_date::DATE AS "day", count(*) AS events, sum(downtime_hours) AS downtime
    FROM dated_logs
    GROUP BY ALL
), produced AS (
    SELECT * RENAME ("date" AS "day") FROM daily_production WHERE machine_id IS NOT NULL AND "date" IS NOT NULL
)
SELECT machine_id, "day", coalesce(readings, 0) AS readings, coalesce(flagged, 0) AS flagged,
       avg_temperature, avg_vibration, avg_pressure, units_produced, defect_count,
       coalesce(events, 0) AS maintenance_events, coalesce(downtime, 0) AS downtime_hours
FROM sensed
FULL JOIN repaired USING (machine_id, "day")
FULL JOIN produced USING (machine_id, "day")
