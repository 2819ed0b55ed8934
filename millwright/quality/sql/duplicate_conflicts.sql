-- uses: raw_cells
WITH ids AS (
    SELECT 'sensor' AS table_name, reading_id AS row_id, count(*) AS copies,
           count(DISTINCT (machine_id, "timestamp", temperature, vibration, pressure, rpm)) AS versions,
           ['machine_id', 'timestamp', 'temperature', 'vibration', 'pressure', 'rpm'] AS names
    FROM sensor_readings GROUP BY reading_id
    UNION ALL
    SELECT 'maintenance', log_id, count(*),
           count(DISTINCT (machine_id, maintenance_date, issue_type, downtime_hours, notes)),
           ['machine_id', 'maintenance_date', 'issue_type', 'downtime_hours', 'notes']
    FROM maintenance_logs GROUP BY log_id
    UNION ALL
    SELECT 'production', record_id, count(*), count(DISTINCT (machine_id, "date", units_produced, defect_count)),
           ['machine_id', 'date', 'units_produced', 'defect_count']
    FROM production_output GROUP BY record_id
), differing AS (
    SELECT table_name, row_id, column_name FROM (SELECT DISTINCT * FROM raw_cells) GROUP BY ALL HAVING count(*) > 1
)
SELECT table_name, row_id, copies, versions,
       string_agg(column_name, ',' ORDER BY list_position(names, column_name)) AS differing_columns
FROM ids
JOIN differing USING (table_name, row_id)
GROUP BY ALL
