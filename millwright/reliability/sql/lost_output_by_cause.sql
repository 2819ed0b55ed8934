-- uses: silver_machines, silver_maintenance, plausible_days
WITH stops AS (
    SELECT *, epoch(maintenance_date) AS began, round(downtime_hours * 3600) AS length
    FROM silver_maintenance
    WHERE length > 0
), shares AS (
    SELECT *, (SELECT max(earlier.began + earlier.length) FROM stops AS earlier
               WHERE earlier.machine_id = stops.machine_id
                 AND (earlier.began < stops.began OR earlier.began = stops.began AND earlier.log_id < stops.log_id)
              ) - began AS already_down
    FROM stops
)
SELECT plant_location, issue_type, count(*) AS stops, sum(own_hours) AS downtime_hours,
       coalesce(sum(own_hours) FILTER (usual_day IS NULL), 0) AS unvalued_hours,
       coalesce(sum(own_hours * usual_day / 24), 0) AS lost_units
FROM (SELECT *, greatest(length - greatest(already_down, 0), 0) / 3600 AS own_hours FROM shares)
LEFT JOIN (SELECT machine_id, median(units_produced::DOUBLE) AS usual_day FROM plausible_days GROUP BY machine_id)
    USING (machine_id)
LEFT JOIN silver_machines USING (machine_id)
GROUP BY plant_location, issue_type
