-- uses: silver_production, dated_logs
WITH days AS (
    SELECT machine_id, "date", max(units_produced) FILTER (units_reported) AS units_produced,
           count(*) FILTER (NOT units_reported) AS unreported_records
    FROM (SELECT machine_id, DATE '2024-02-05' + unnest(range(63))::INTEGER AS "date"
          FROM (SELECT machine_id FROM silver_production UNION SELECT machine_id FROM dated_logs))
    LEFT JOIN silver_production USING (machine_id, "date")
    GROUP BY machine_id, "date"
), stops AS (
    SELECT machine_id, "date", greatest(epoch(maintenance_date), epoch("date")) AS began,
           least(epoch(maintenance_date) + round(downtime_hours * 3600), epoch("date" + 1)) AS ended
    FROM days
    JOIN dated_logs USING (machine_id)
    WHERE began < ended
), stretches AS (
    SELECT machine_id, "date", sum(step) OVER sweep AS open_stops, lead(instant) OVER sweep - instant AS length
    FROM (SELECT machine_id, "date", unnest([began, ended]) AS instant, unnest([1, -1]) AS step FROM stops)
    WINDOW sweep AS (PARTITION BY machine_id, "date" ORDER BY instant)
)
SELECT machine_id, "date", units_produced, unreported_records,
       coalesce(sum(length) FILTER (open_stops > 0), 0)::BIGINT AS down_seconds,
       CASE WHEN unreported_records > 0 AND down_seconds > 0 THEN 'explained'
            WHEN unreported_records > 0 THEN 'unlogged_stop'
            WHEN down_seconds = 86400 AND units_produced > 0 THEN 'made_while_down'
            WHEN down_seconds = 86400 THEN 'uncounted_stop' END AS finding
FROM days
LEFT JOIN stretches USING (machine_id, "date")
GROUP BY machine_id, "date", units_produced, unreported_records
HAVING finding IS NOT NULL
