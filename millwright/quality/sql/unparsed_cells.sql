-- uses: raw_cells
SELECT table_name, column_name, cell AS raw_value, count(*) AS cell_count, min(row_id) AS first_id
FROM raw_cells
WHERE trim(cell, ' ') <> ''
  AND CASE WHEN column_name IN ('install_date', 'date') THEN $parse_iso_time(cell) IS NULL
           WHEN column_name IN ('timestamp', 'maintenance_date') THEN $parse_time(cell) IS NULL
           WHEN column_name IN ('temperature', 'vibration', 'pressure', 'rpm', 'downtime_hours')
               THEN $parse_number(cell) IS NULL
           WHEN column_name IN ('units_produced', 'defect_count') THEN $parse_count(cell) IS NULL END
GROUP BY ALL
