-- uses: landing_records
SELECT *
FROM (
    SELECT file_id, line_no, unnest(header) AS column_name, feed, unnest(fields) AS cell_value
    FROM landing_records
    WHERE list_has_any(header, declared) AND list_unique(header) = len(header) AND NOT list_contains(header, '')
      AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') AND len(fields) = len(header)
      AND (file_id, line) NOT IN (SELECT (file_id, line) FROM landing_lines WHERE is_header)
)
WHERE cell_value <> ''
