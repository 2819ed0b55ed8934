-- uses: silver_sensor
SELECT received_at::DATE AS received_day,
       CASE WHEN delay IS NULL THEN 'undated' WHEN delay < 0 THEN 'early' WHEN delay <= 3600 THEN 'within_hour'
            WHEN delay <= 86400 THEN 'within_day'
                WHEN delay <= 604800 THEN 'within_week' ELSE 'older' END AS delay_band,
       count(*) AS readings, max(delay) AS max_delay_seconds
FROM (SELECT received_at, floor(epoch(received_at - "timestamp"))::BIGINT AS delay FROM silver_sensor)
GROUP BY ALL
