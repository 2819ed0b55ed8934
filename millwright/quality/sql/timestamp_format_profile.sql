WITH cells AS (
    SELECT 'sensor' AS table_name, "timestamp" AS cell FROM sensor_readings
    UNION ALL SELECT 'maintenance', maintenance_date FROM maintenance_logs
), parsed AS (
    SELECT table_name, trim(cell, ' ') AS trimmed, $parse_time(cell) AS parsed_time FROM cells
)
SELECT table_name,
       CASE coalesce(trimmed, '')
            WHEN '' THEN 'missing'
            WHEN strftime(parsed_time, '%Y-%m-%d %H:%M:%S') THEN 'iso_space'
            WHEN strftime(parsed_time, '%d/%m/%Y %H:%M') THEN 'day_first'
            WHEN strftime(parsed_time, '%m-%d-%Y %H:%M:%S') THEN 'month_first'
            WHEN strftime(parsed_time, '%Y-%m-%dT%H:%M:%S') THEN 'iso_t'
            ELSE 'unparsed' END AS time_format,
       count(*) AS row_count, min(parsed_time) AS earliest, max(parsed_time) AS latest
FROM parsed
GROUP BY ALL
