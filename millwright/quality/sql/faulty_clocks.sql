-- uses: dated_readings
SELECT machine_id, count(*) AS readings, count(*) FILTER (delay < 0) AS readings_ahead,
       count(*) FILTER (wrong AND delay > 0) AS readings_behind, -min(delay) FILTER (delay < 0) AS max_seconds_ahead,
       min(received_at) FILTER (wrong) AS first_wrong_at, max(received_at) FILTER (wrong) AS last_wrong_at,
       max(received_at) FILTER (wrong) = max(received_at) AS still_wrong
FROM (
    SELECT *, floor(epoch(received_at - "timestamp"))::BIGINT AS delay, delay NOT BETWEEN 0 AND 30 * 86400 AS wrong
    FROM dated_readings
)
GROUP BY machine_id
HAVING bool_or(wrong)
