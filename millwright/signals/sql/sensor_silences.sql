-- uses: dated_readings
SELECT machine_id, "timestamp" AS silent_from,
       lead("timestamp") OVER (PARTITION BY machine_id ORDER BY "timestamp") AS resumed_at,
       epoch(coalesce(resumed_at, '2024-04-08') - silent_from)::BIGINT AS silent_seconds
FROM dated_readings
WHERE "timestamp" < '2024-04-08'
QUALIFY silent_seconds > 12 * 3600
