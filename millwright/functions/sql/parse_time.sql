CASE WHEN trim($text, ' ') IN (strftime(try_strptime(trim($text, ' '), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'),
                               strftime(try_strptime(trim($text, ' '), '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M'),
                               strftime(try_strptime(trim($text, ' '), '%m-%d-%Y %H:%M:%S'), '%m-%d-%Y %H:%M:%S'),
                               strftime(try_strptime(trim($text, ' '), '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S'))
     THEN try_strptime(trim($text, ' '),
         ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M', '%m-%d-%Y %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
END
