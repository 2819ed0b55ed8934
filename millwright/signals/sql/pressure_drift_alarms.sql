-- uses: dated_readings
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT machine_id, "timestamp",
           row_number() OVER (PARTITION BY machine_id ORDER BY "timestamp", reading_id) AS step,
           (pressure - avg(pressure) OVER machine) / stddev_pop(pressure) OVER machine - 0.5 AS added
    FROM dated_readings
    WHERE pressure IS NOT NULL
    WINDOW machine AS (PARTITION BY machine_id)
    QUALIFY min(pressure) OVER machine < max(pressure) OVER machine
), walk AS (
    SELECT *, greatest(added, 0) AS score FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, greatest(w.score + n.added, 0)
    FROM walk w
    JOIN numbered n ON n.machine_id = w.machine_id AND n.step = w.step + 1
)
SELECT machine_id, "timestamp"::DATE AS "day", count(*) AS alarms, min("timestamp") AS first_alarm_at,
       max(score) AS peak_score
FROM walk
WHERE score > 5
GROUP BY ALL
