-- The raw plant rows without a name, an hour or a number.
-- uses: parsed_plant_rows
SELECT
    feed, nombre, fecha, hora, valor, file_path, modification_date,
    nombre IS NULL AS no_name, value_date IS NULL AS no_time, value IS NULL AS no_value
FROM parsed_plant_rows
WHERE no_name OR no_time OR no_value
