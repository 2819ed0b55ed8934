-- uses: silver_machines, dated_readings
WITH measured AS (
    SELECT machine_type, "timestamp" >= '2024-04-01' AS recent,
           unnest(['temperature', 'vibration', 'pressure', 'rpm']) AS channel,
           unnest([temperature, vibration, pressure, rpm]) AS "value"
    FROM dated_readings
    JOIN silver_machines USING (machine_id)
), gaps AS (
    SELECT *, count(*) FILTER (recent) OVER up_to / count(*) FILTER (recent) OVER whole
              - count(*) FILTER (NOT recent) OVER up_to / count(*) FILTER (NOT recent) OVER whole AS gap
    FROM measured
    WHERE "value" IS NOT NULL
    WINDOW whole AS (PARTITION BY machine_type, channel), up_to AS (whole ORDER BY "value")
)
SELECT machine_type, channel, count(*) FILTER (NOT recent) AS earlier_count, count(*) FILTER (recent) AS recent_count,
       avg("value") FILTER (NOT recent) AS earlier_mean, avg("value") FILTER (recent) AS recent_mean,
       max(abs(gap)) AS distance,
       distance > sqrt(-ln(0.0005) / 2 * (1 / earlier_count + 1 / recent_count)) AS has_shifted
FROM gaps
GROUP BY machine_type, channel
HAVING earlier_count > 0 AND recent_count > 0
