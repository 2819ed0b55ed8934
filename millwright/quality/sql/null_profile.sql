-- uses: raw_cells, declared_columns, silver_machines, silver_sensor, silver_maintenance, silver_production
WITH counts AS (
    SELECT 'raw' AS stage, table_name, count(row_id) AS row_count, column_name, count(nullif(cell, '')) AS present
    FROM declared_columns
    LEFT JOIN raw_cells USING (table_name, column_name)
    GROUP BY table_name, column_name
    UNION ALL
    SELECT 'silver', 'machines', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_machines)
        UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'silver', 'sensor', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_sensor)
        UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'silver', 'maintenance', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_maintenance)
        UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE n)))
    UNION ALL
    SELECT 'silver', 'production', * FROM (SELECT count(*) AS n, count(COLUMNS(*)) FROM silver_production)
        UNPIVOT (present FOR column_name IN (COLUMNS(* EXCLUDE n)))
)
SELECT stage, table_name, column_name, row_count, row_count - present AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM counts
WHERE column_name NOT IN ('received_at', 'units_reported')
