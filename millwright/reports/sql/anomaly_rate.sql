-- uses: judged_readings
SELECT CASE grouping(machine_id) WHEN 0 THEN 'machine' ELSE 'all' END AS scope, machine_id, count(*) AS readings,
       count(*) FILTER (temperature > 90) AS over_temperature, count(*) FILTER (vibration > 4.0) AS over_vibration,
       count(*) FILTER (pressure > 150) AS over_pressure, count(*) FILTER (is_flagged) AS flagged,
       flagged / nullif(readings, 0) AS flagged_share
FROM judged_readings
GROUP BY ROLLUP (machine_id)
