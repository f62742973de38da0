-- When each column of a plant folder appeared, and how full it is.
-- uses: plant_cells
SELECT
    folder,
    column_name,
    first(file_path ORDER BY modification_date, file_path) AS first_file,
    min(modification_date) AS first_seen,
    count(DISTINCT file_path) AS file_count,
    count(field) AS filled_rows,
    data_lines - count(field) AS null_rows
FROM plant_cells
JOIN (
    SELECT folder, count(DISTINCT (file_path, line_number)) FILTER (NOT is_header) AS data_lines
    FROM plant_cells
    GROUP BY folder
) USING (folder)
GROUP BY folder, column_name, data_lines
