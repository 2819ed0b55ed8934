-- uses: judged_readings
SELECT * FROM judged_readings WHERE machine_id IS NOT NULL AND "timestamp" IS NOT NULL
