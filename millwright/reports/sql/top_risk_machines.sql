-- uses: judged_readings, silver_machines
WITH last_week AS (
    SELECT plant_location, machine_id, count(*) AS readings, count(*) FILTER (is_flagged) AS flagged,
           flagged / readings AS flagged_share
    FROM judged_readings
    JOIN silver_machines USING (machine_id)
    WHERE "timestamp" >= '2024-04-01' AND "timestamp" < '2024-04-08'
    GROUP BY plant_location, machine_id
)
SELECT plant_location,
       (row_number() OVER (PARTITION BY plant_location ORDER BY flagged_share DESC, flagged DESC, machine_id))::INTEGER
           AS risk_rank,
       machine_id, readings, flagged, flagged_share
FROM last_week
WHERE flagged > 0
QUALIFY risk_rank <= 10
