-- uses: dated_readings
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT reading_id, machine_id, "timestamp", vibration,
           row_number() OVER (PARTITION BY machine_id ORDER BY "timestamp", reading_id) AS step
    FROM dated_readings
    WHERE vibration IS NOT NULL
), walk AS (
    SELECT *, vibration AS smoothed FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, 0.2 * n.vibration + 0.8 * w.smoothed
    FROM walk w
    JOIN numbered n ON n.machine_id = w.machine_id AND n.step = w.step + 1
)
SELECT * EXCLUDE step FROM walk
