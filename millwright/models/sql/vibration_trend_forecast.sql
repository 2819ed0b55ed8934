-- uses: dated_readings, dated_logs
WITH series AS (
    SELECT machine_id, vibration, epoch("timestamp" - TIMESTAMP '2024-04-08') / 86400 AS days
    FROM dated_readings
    JOIN (SELECT machine_id, max(maintenance_date) AS repaired_at FROM dated_logs
        WHERE maintenance_date < '2024-04-08' GROUP BY ALL)
        USING (machine_id)
    WHERE vibration IS NOT NULL AND "timestamp" > repaired_at AND "timestamp" < '2024-04-08'
)
SELECT machine_id, count(*) AS readings, regr_slope(vibration, days) AS slope_per_day,
       regr_intercept(vibration, days) AS current_level,
       CASE WHEN current_level >= 4.0 THEN 0
           WHEN slope_per_day > 0.001 THEN (4.0 - current_level) / slope_per_day END AS days_to_limit
FROM series
GROUP BY machine_id
HAVING count(DISTINCT days) >= 5
