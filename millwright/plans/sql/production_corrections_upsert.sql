-- uses: silver_production
SELECT *, min(received_at) OVER (PARTITION BY record_id) AS first_received_at
FROM silver_production
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY received_at DESC, units_reported DESC, units_produced DESC, defect_count DESC,
             "date" DESC NULLS LAST, machine_id DESC NULLS LAST) = 1
