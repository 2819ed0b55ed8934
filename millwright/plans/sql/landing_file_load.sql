-- uses: landing_records
SELECT file_id, h.feed, h.status,
       count(*) FILTER (is_accepted) AS accepted, count(*) FILTER (NOT is_accepted) AS quarantined
FROM landing_headers h
LEFT JOIN landing_records USING (file_id)
GROUP BY ALL
