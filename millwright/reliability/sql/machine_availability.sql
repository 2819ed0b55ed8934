-- uses: dated_logs
WITH weeks AS (
    SELECT machine_id, DATE '2024-02-05' + 7 * unnest(range(9))::INTEGER AS week_start FROM machines
), stops AS (
    SELECT machine_id, week_start, greatest(epoch(maintenance_date), epoch(week_start)) AS began,
           least(epoch(maintenance_date) + round(downtime_hours * 3600), epoch(week_start + 7)) AS ended
    FROM weeks
    JOIN dated_logs USING (machine_id)
    WHERE began < ended
), edges AS (
    SELECT machine_id, week_start, unnest([began, ended]) AS instant, unnest([1, -1]) AS step FROM stops
), stretches AS (
    SELECT machine_id, week_start, sum(step) OVER sweep AS open_stops, lead(instant) OVER sweep - instant AS length
    FROM edges
    WINDOW sweep AS (PARTITION BY machine_id, week_start ORDER BY instant)
)
SELECT machine_id, week_start, coalesce(sum(length) FILTER (open_stops > 0), 0)::BIGINT AS down_seconds,
       (604800 - down_seconds) / 604800 AS availability
FROM weeks
LEFT JOIN stretches USING (machine_id, week_start)
GROUP BY machine_id, week_start
