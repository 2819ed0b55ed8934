-- uses: silver_maintenance
SELECT machine_id, count(*) AS total_maintenance_events, avg(downtime_hours) AS avg_downtime_per_event,
       max(maintenance_date) AS last_maintenance_date
FROM silver_maintenance
GROUP BY machine_id
