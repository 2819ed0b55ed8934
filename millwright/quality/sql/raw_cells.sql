SELECT 'machines' AS table_name, * FROM (SELECT machine_id AS row_id, COLUMNS(*)::VARCHAR FROM machines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'sensor', * FROM (SELECT reading_id AS row_id, COLUMNS(* EXCLUDE received_at)::VARCHAR FROM sensor_readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'maintenance', * FROM (SELECT log_id AS row_id, COLUMNS(* EXCLUDE received_at)::VARCHAR FROM maintenance_logs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
UNION ALL
SELECT 'production', * FROM (SELECT record_id AS row_id, COLUMNS(* EXCLUDE received_at)::VARCHAR FROM production_output)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
