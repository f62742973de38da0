-- The cells of the files in the six plant folders.
-- uses: csv_cells
SELECT *
FROM csv_cells
WHERE mark = ';'
    AND first_of_name
    AND regexp_matches(file_path, '^(solar|eolic)/(real|coor|reducciones)/')
