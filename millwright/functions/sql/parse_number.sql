CASE WHEN regexp_full_match(trim($text, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim($text, ' ') AS DOUBLE))
     THEN TRY_CAST(trim($text, ' ') AS DOUBLE) END
