CASE array_to_string(list_sort(list_distinct(list($text))), ',')
     WHEN 'bigint' THEN 'bigint'
     WHEN 'double' THEN 'double'
     WHEN 'bigint,double' THEN 'double'
     WHEN 'date' THEN 'date'
     WHEN 'timestamp' THEN 'timestamp'
     WHEN 'date,timestamp' THEN 'timestamp'
     ELSE 'string' END
