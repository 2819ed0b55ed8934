-- uses: silver_machines, dated_logs
SELECT machine_type, lead(maintenance_date) OVER in_order IS NOT NULL AS ended,
       epoch(coalesce(lead(maintenance_date) OVER in_order, '2024-04-08') - maintenance_date) / 86400 AS length
FROM (SELECT DISTINCT machine_id, maintenance_date FROM dated_logs WHERE maintenance_date < '2024-04-08')
JOIN silver_machines USING (machine_id)
WINDOW in_order AS (PARTITION BY machine_id ORDER BY maintenance_date)
