SELECT table_name, unnest(map_keys(types)) AS column_name, unnest(map_values(types)) AS declared_type
FROM (VALUES
    ('machines', MAP {'machine_id': 'bigint', 'machine_type': 'string', 'plant_location': 'string',
                      'manufacturer': 'string', 'install_date': 'timestamp'}),
    ('sensor', MAP {'reading_id': 'bigint', 'machine_id': 'bigint', 'timestamp': 'timestamp',
                    'temperature': 'double', 'vibration': 'double', 'pressure': 'double', 'rpm': 'double'}),
    ('maintenance', MAP {'log_id': 'bigint', 'machine_id': 'bigint', 'maintenance_date': 'timestamp',
                         'issue_type': 'string', 'downtime_hours': 'double', 'notes': 'string'}),
    ('production', MAP {'record_id': 'bigint', 'machine_id': 'bigint', 'date': 'date',
                        'units_produced': 'bigint', 'defect_count': 'bigint'})
) AS declared (table_name, types)
