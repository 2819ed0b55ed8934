-- uses: silver_machines, parsed_updates
WITH states AS (
    SELECT *, [machine_type, plant_location, manufacturer, install_date::VARCHAR] AS entry
    FROM (SELECT * FROM parsed_updates UNION ALL BY NAME SELECT * FROM silver_machines)
    QUALIFY row_number() OVER (PARTITION BY machine_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT *
    FROM states
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY machine_id ORDER BY changed_at NULLS FIRST)
)
SELECT machine_id, (row_number() OVER in_order)::INTEGER AS version, machine_type, plant_location, manufacturer,
       install_date, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY machine_id ORDER BY changed_at NULLS FIRST)
