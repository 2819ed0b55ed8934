-- uses: silver_machines, silver_sensor, silver_maintenance, silver_production
WITH copies AS (
    SELECT 'raw' AS stage, 'machines' AS table_name, count(*) AS n FROM machines GROUP BY machine_id
    UNION ALL SELECT 'raw', 'sensor', count(*) FROM sensor_readings GROUP BY reading_id
    UNION ALL SELECT 'raw', 'maintenance', count(*) FROM maintenance_logs GROUP BY log_id
    UNION ALL SELECT 'raw', 'production', count(*) FROM production_output GROUP BY record_id
    UNION ALL SELECT 'silver', 'machines', count(*) FROM silver_machines GROUP BY machine_id
    UNION ALL SELECT 'silver', 'sensor', count(*) FROM silver_sensor GROUP BY reading_id
    UNION ALL SELECT 'silver', 'maintenance', count(*) FROM silver_maintenance GROUP BY log_id
    UNION ALL SELECT 'silver', 'production', count(*) FROM silver_production GROUP BY record_id
), keyed AS (
    SELECT unnest(['raw', 'silver']) AS stage, *
    FROM (VALUES ('machines', 'machine_id'), ('sensor', 'reading_id'), ('maintenance', 'log_id'),
                 ('production', 'record_id')) AS keys (table_name, key_column)
)
SELECT stage, table_name, key_column, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_copies,
       row_count = distinct_keys AS is_unique
FROM keyed
LEFT JOIN copies USING (stage, table_name)
GROUP BY stage, table_name, key_column
