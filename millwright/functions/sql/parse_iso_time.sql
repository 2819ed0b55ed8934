CASE WHEN regexp_full_match(trim($text, ' '), '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND NOT starts_with(trim($text, ' '), '0000')
     THEN TRY_CAST(trim($text, ' ') AS TIMESTAMP) END
