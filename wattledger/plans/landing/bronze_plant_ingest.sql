-- One row per data line of the plant files.
-- uses: plant_cells
SELECT
    CASE split_part(folder, '/', 2)
        WHEN 'coor' THEN 'coordinated' WHEN 'reducciones' THEN 'reductions' ELSE 'real'
    END AS feed,
    split_part(folder, '/', 1) AS resource,
    max(field) FILTER (column_name = 'nombre') AS nombre,
    max(as_timestamp) FILTER (column_name = 'fecha') AS fecha,
    max(as_int) FILTER (column_name = 'hora') AS hora,
    max(field) FILTER (column_name = 'valor') AS valor,
    file_path,
    modification_date
FROM plant_cells
WHERE NOT is_header
GROUP BY folder, file_path, modification_date, line_number
