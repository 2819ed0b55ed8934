-- uses: silver_machines, dated_logs
WITH stops AS (
    SELECT plant_location, maintenance_date AS began,
           began + to_seconds(least(round(downtime_hours * 3600), 366 * 86400)::BIGINT) AS ended
    FROM dated_logs
    LEFT JOIN silver_machines USING (machine_id)
    WHERE round(downtime_hours * 3600) > 0
), days AS (
    SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS midnight FROM stops
)
SELECT plant_location, midnight::DATE AS "day", count(*) FILTER (began >= midnight) AS repairs_begun,
       max((SELECT count(*) FROM stops AS other
            WHERE other.plant_location IS NOT DISTINCT FROM days.plant_location
              AND other.began <= greatest(days.began, midnight)
              AND other.ended > greatest(days.began, midnight))) AS peak_open_repairs
FROM days
GROUP BY plant_location, midnight
