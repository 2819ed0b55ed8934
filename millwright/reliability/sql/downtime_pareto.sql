-- uses: silver_machines, silver_maintenance
WITH causes AS (
    SELECT plant_location, issue_type, count(*) AS events, sum(round(downtime_hours * 60))::BIGINT AS downtime_minutes
    FROM silver_maintenance
    LEFT JOIN silver_machines USING (machine_id)
    WHERE round(downtime_hours * 60) >= 1
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranked)::INTEGER AS issue_rank,
       downtime_minutes / sum(downtime_minutes) OVER plant AS share,
       sum(downtime_minutes) OVER ranked / sum(downtime_minutes) OVER plant AS cumulative_share
FROM causes
WINDOW plant AS (PARTITION BY plant_location),
       ranked AS (PARTITION BY plant_location ORDER BY downtime_minutes DESC, issue_type NULLS LAST)
