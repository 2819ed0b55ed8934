-- uses: landing_headers
SELECT file_id, feed, status,
       CASE WHEN status NOT IN ('unknown_feed', 'empty') THEN coalesce(array_to_string(
           list_sort([name FOR name IN declared IF NOT list_contains(header, name)]), ','), '') END AS missing_columns,
       CASE WHEN status NOT IN ('unknown_feed', 'empty') THEN coalesce(array_to_string(
           list_sort(list_distinct([name FOR name IN header IF NOT list_contains(declared, name)])), ','), '') END
               AS extra_columns
FROM landing_headers
