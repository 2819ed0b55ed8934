-- uses: dated_logs, plausible_days
WITH spans AS (
    SELECT machine_id, epoch(starts_at) AS began, epoch(ends_at) AS ended, 1 AS shift, 0 AS stop FROM planned_shifts
    UNION ALL
    SELECT machine_id, epoch(maintenance_date), epoch(maintenance_date) + round(downtime_hours * 3600), 0, 1
    FROM dated_logs
), edges AS (
    SELECT machine_id, week_start, shift, stop, unnest([1, -1]) AS step,
           least(greatest(floor(unnest([began, ended])), epoch(week_start)), epoch(week_start + 7)) AS instant
    FROM spans, (SELECT DATE '2024-02-05' + 7 * unnest(range(9))::INTEGER AS week_start)
    WHERE began < ended AND machine_id IS NOT NULL
), stretches AS (
    SELECT machine_id, week_start, sum(step * shift) OVER sweep AS shifts, sum(step * stop) OVER sweep AS stops,
           lead(instant) OVER sweep - instant AS length
    FROM edges
    WINDOW sweep AS (PARTITION BY machine_id, week_start ORDER BY instant)
), times AS (
    SELECT machine_id, week_start, sum(length)::BIGINT AS planned_seconds,
           coalesce(sum(length) FILTER (stops = 0), 0)::BIGINT AS running_seconds
    FROM stretches
    WHERE shifts > 0 AND length > 0
    GROUP BY ALL
), made AS (
    SELECT machine_id, date_trunc('week', "date")::DATE AS week_start, sum(units_produced::DOUBLE) AS units,
           sum((units_produced - defect_count)::DOUBLE) AS good_units
    FROM plausible_days
    GROUP BY ALL
)
SELECT machine_id, week_start, planned_seconds, running_seconds, running_seconds / planned_seconds AS availability,
       coalesce(units, 0) / nullif(rate * running_seconds, 0) AS performance, good_units / units AS quality,
       coalesce(good_units, 0) / (rate * planned_seconds) AS oee
FROM times
LEFT JOIN made USING (machine_id, week_start)
LEFT JOIN (SELECT machine_id, rated_daily_units / 86400 AS rate FROM machine_ratings WHERE rate > 0) USING (machine_id)
