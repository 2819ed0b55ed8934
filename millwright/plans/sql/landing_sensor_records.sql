-- uses: landing_records
SELECT file_id, line_no,
       TRY_CAST(fields[list_position(header, 'reading_id')] AS BIGINT) AS reading_id,
       TRY_CAST(fields[list_position(header, 'machine_id')] AS BIGINT) AS machine_id,
       nullif(fields[list_position(header, 'timestamp')], '') AS "timestamp",
       nullif(fields[list_position(header, 'temperature')], '') AS temperature,
       nullif(fields[list_position(header, 'vibration')], '') AS vibration,
       nullif(fields[list_position(header, 'pressure')], '') AS pressure,
       nullif(fields[list_position(header, 'rpm')], '') AS rpm,
       file_name AS source_file, received_at
FROM landing_records
WHERE is_accepted AND feed = 'sensor_readings'
