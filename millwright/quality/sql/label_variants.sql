-- uses: silver_machines, silver_maintenance
WITH named(table_name, column_name, "label") AS (
    SELECT 'machines', 'machine_type', machine_type FROM silver_machines
    UNION ALL SELECT 'machines', 'plant_location', plant_location FROM silver_machines
    UNION ALL SELECT 'machines', 'manufacturer', manufacturer FROM silver_machines
    UNION ALL SELECT 'maintenance', 'issue_type', issue_type FROM silver_maintenance
)
SELECT *, first("label") OVER alike AS usual_label, first(row_count) OVER alike AS usual_row_count
FROM (SELECT *, count(*) AS row_count FROM named GROUP BY ALL)
WINDOW alike AS (PARTITION BY table_name, column_name, lower(trim("label", ' ')) ORDER BY row_count DESC, "label")
QUALIFY "label" <> usual_label
