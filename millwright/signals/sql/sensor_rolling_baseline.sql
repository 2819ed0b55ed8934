-- uses: dated_readings
SELECT reading_id, machine_id, "timestamp", temperature,
       count(*) OVER last_day AS baseline_count, avg(temperature) OVER last_day AS baseline_mean,
       CASE WHEN baseline_count >= 4 THEN baseline_mean + 3 * greatest(0.5, stddev_samp(temperature) OVER last_day) END
           AS upper_limit,
       coalesce(temperature - upper_limit > 1e-6, false) AS is_spike
FROM dated_readings
WHERE temperature IS NOT NULL
WINDOW last_day AS (
    PARTITION BY machine_id ORDER BY "timestamp" RANGE BETWEEN INTERVAL 24 HOURS PRECEDING
        AND INTERVAL 1 SECOND PRECEDING)
