-- uses: judged_readings, machine_history
SELECT h.plant_location, date_trunc('week', r."timestamp")::DATE AS week_start, count(*) AS readings,
       count(*) FILTER (is_flagged) AS flagged, count(DISTINCT r.machine_id) AS machine_count
FROM judged_readings r
LEFT JOIN machine_history h
  ON h.machine_id = r.machine_id
 AND r."timestamp" >= coalesce(h.valid_from, '-infinity') AND r."timestamp" < coalesce(h.valid_to, 'infinity')
WHERE r."timestamp" IS NOT NULL
GROUP BY ALL
