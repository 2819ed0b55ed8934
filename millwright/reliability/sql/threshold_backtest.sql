-- uses: dated_readings, dated_logs
WITH candidates AS (
    SELECT channel, unnest(thresholds)::DOUBLE AS threshold
    FROM (VALUES ('temperature', [80, 85, 90, 95]), ('vibration', [3.0, 3.5, 4.0, 4.5]),
                 ('pressure', [130, 140, 150, 160])) AS limits (channel, thresholds)
), alerts AS (
    SELECT *
    FROM dated_readings UNPIVOT (level FOR channel IN (temperature, vibration, pressure))
    JOIN candidates USING (channel)
    WHERE level > threshold
)
SELECT channel, threshold, count(DISTINCT reading_id) AS alerts,
       count(DISTINCT reading_id) FILTER (log_id IS NOT NULL) AS confirmed_alerts,
       count(DISTINCT log_id) AS warned_logs,
       confirmed_alerts / nullif(count(DISTINCT reading_id), 0) AS alert_precision,
       warned_logs / nullif((SELECT count(*) FROM dated_logs), 0) AS log_recall
FROM candidates
LEFT JOIN alerts a USING (channel, threshold)
LEFT JOIN dated_logs l
  ON l.machine_id = a.machine_id AND maintenance_date > "timestamp"
      AND maintenance_date <= "timestamp" + INTERVAL 72 HOURS
GROUP BY channel, threshold
