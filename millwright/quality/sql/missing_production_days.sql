-- uses: silver_production
SELECT machine_id, "date" + 1 AS first_missing, next_date - 1 AS last_missing,
       (next_date - "date" - 1)::INTEGER AS missing_days
FROM (
    SELECT machine_id, "date", lead("date") OVER (PARTITION BY machine_id ORDER BY "date") AS next_date
    FROM silver_production
    WHERE machine_id IS NOT NULL AND "date" IS NOT NULL
)
WHERE next_date - "date" > 1
