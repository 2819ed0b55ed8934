SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM landing_files)
)
WHERE line <> ''
