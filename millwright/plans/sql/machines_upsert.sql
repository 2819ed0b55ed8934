-- uses: silver_machines, parsed_updates
SELECT *
FROM (SELECT * FROM parsed_updates UNION ALL BY NAME SELECT * FROM silver_machines)
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
