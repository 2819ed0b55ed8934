-- uses: silver_sensor, silver_machines
WITH RECURSIVE kept AS (
    SELECT 0 AS pass, machine_type, channel, level
    FROM silver_sensor UNPIVOT (level FOR channel IN (temperature, vibration, pressure))
    JOIN silver_machines USING (machine_id)
    UNION ALL
    SELECT pass + 1, machine_type, channel, level
    FROM kept
    WHERE pass < 10
    WINDOW peers AS (PARTITION BY machine_type, channel)
    QUALIFY abs(level - avg(level) OVER peers) <= 3 * stddev_pop(level) OVER peers + 1e-9
)
SELECT machine_type, channel, count(*) FILTER (pass = 0) AS value_count, count(*) FILTER (pass = 10) AS kept_count,
       avg(level) FILTER (pass = 10) AS baseline_mean, stddev_pop(level) FILTER (pass = 10) AS baseline_stddev,
       baseline_mean + 3 * baseline_stddev AS upper_limit
FROM kept
GROUP BY machine_type, channel
