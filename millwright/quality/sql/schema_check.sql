-- uses: raw_cells, declared_columns, unparsed_cells
SELECT table_name, column_name, declared_type, coalesce(filled, 0) AS cells,
       (cells - coalesce(unreadable, 0))::BIGINT AS readable_cells, readable_cells / nullif(cells, 0) AS readable_share,
       coalesce(readable_share >= 0.99, true) AS agrees
FROM declared_columns
LEFT JOIN (SELECT table_name, column_name, count(nullif(trim(cell, ' '), '')) AS filled FROM raw_cells GROUP BY ALL)
    USING (table_name, column_name)
LEFT JOIN (SELECT table_name, column_name, sum(cell_count) AS unreadable FROM unparsed_cells GROUP BY ALL)
    USING (table_name, column_name)
