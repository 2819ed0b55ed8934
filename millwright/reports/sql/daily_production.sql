-- uses: silver_production
SELECT machine_id, "date", units_produced, defect_count
FROM silver_production
QUALIFY row_number() OVER (
    PARTITION BY machine_id, "date" ORDER BY record_id, received_at, units_produced, defect_count) = 1
