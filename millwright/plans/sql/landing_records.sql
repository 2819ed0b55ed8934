-- uses: landing_headers
WITH split AS (
    SELECT *, [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
    FROM landing_lines
    JOIN landing_headers USING (file_id)
    WHERE NOT is_header
)
SELECT *, status IN ('ok', 'reordered')
          AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
          AND len(fields) = len(header)
          AND list_bool_and([regexp_full_match(fields[list_position(header, name)], '[0-9]{1,18}')
                             OR (name = 'machine_id' AND feed <> 'machines'
                                 AND fields[list_position(header, name)] = '')
                             FOR name IN header IF ends_with(name, '_id')]) AS is_accepted
FROM split
