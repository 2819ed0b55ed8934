CASE WHEN nullif($text, '') IS NULL THEN NULL
     WHEN regexp_full_match(trim($text, ' '), '[+-]?[0-9]{1,18}') THEN 'bigint'
     WHEN $parse_number($text) IS NOT NULL THEN 'double'
     WHEN $parse_iso_time($text) IS NULL THEN 'string'
     WHEN length(trim($text, ' ')) = 10 THEN 'date'
     ELSE 'timestamp' END
