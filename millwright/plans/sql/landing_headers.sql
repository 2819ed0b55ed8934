-- uses: landing_lines
WITH feeds (feed, declared) AS (VALUES
    ('machines', ['machine_id', 'machine_type', 'plant_location', 'manufacturer', 'install_date']),
    ('sensor_readings', ['reading_id', 'machine_id', 'timestamp', 'temperature', 'vibration', 'pressure', 'rpm']),
    ('maintenance_logs', ['log_id', 'machine_id', 'maintenance_date', 'issue_type', 'downtime_hours', 'notes']),
    ('production_output', ['record_id', 'machine_id', 'date', 'units_produced', 'defect_count'])
), headers AS (
    SELECT file_id, [lower(trim(piece, ' "')) FOR piece IN string_split(line, ',')] AS header
    FROM landing_lines
    WHERE is_header
)
SELECT file_id, feed, file_name, received_at, declared, header,
       CASE WHEN declared IS NULL THEN 'unknown_feed'
            WHEN header IS NULL THEN 'empty'
            WHEN header = declared THEN 'ok'
            WHEN len(header) = len(declared) AND list_has_all(header, declared) THEN 'reordered'
            ELSE 'mismatch' END AS status
FROM landing_files
LEFT JOIN feeds USING (feed)
LEFT JOIN headers USING (file_id)
