-- uses: daily_production
SELECT *
FROM daily_production
WHERE machine_id IS NOT NULL AND "date" IS NOT NULL AND units_produced > 0 AND defect_count BETWEEN 0 AND units_produced
