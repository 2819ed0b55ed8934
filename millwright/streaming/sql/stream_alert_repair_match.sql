-- uses: judged_deliveries, parsed_logs
SELECT DISTINCT reading_id, log_id, machine_id, epoch(maintenance_date - "timestamp")::BIGINT AS lead_seconds
FROM judged_deliveries
JOIN parsed_logs l USING (machine_id)
WHERE is_flagged AND hours_off <= 14 * 24
  AND maintenance_date BETWEEN l.received_at - INTERVAL 14 DAYS AND l.received_at + INTERVAL 14 DAYS
  AND lead_seconds BETWEEN 1 AND 72 * 3600
