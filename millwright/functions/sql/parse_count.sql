CASE WHEN regexp_full_match(trim($text, ' '), '[+-]?[0-9]+(\.[0-9]*)?')
     THEN TRY_CAST(split_part(trim($text, ' '), '.', 1) AS BIGINT) END
