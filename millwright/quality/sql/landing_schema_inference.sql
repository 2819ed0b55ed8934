-- uses: landing_records
WITH fields AS (
    SELECT feed, unnest(header) AS column_name, unnest(fields) AS field FROM landing_records WHERE is_accepted
), kinds AS (
    SELECT feed, column_name, $cell_kind(field) AS kind, count(nullif(field, '')) AS n FROM fields GROUP BY ALL
)
SELECT feed, column_name, sum(n)::BIGINT AS cells, $widest_kind(kind) AS inferred_type,
       first(kind ORDER BY n DESC, list_position(['bigint', 'double', 'date', 'timestamp', 'string'], kind))
           AS common_type,
       max(n) AS common_cells
FROM kinds
GROUP BY feed, column_name
