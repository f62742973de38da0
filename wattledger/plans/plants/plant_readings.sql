-- The cleaned readings of all plant feeds.
-- uses: parsed_plant_rows
SELECT
    feed, sha256(nombre) AS hash_key, plant_name, value_date, value,
    TIMESTAMP '2025-03-01' AS load_date, file_path AS record_source, resource, modification_date
FROM parsed_plant_rows
WHERE nombre IS NOT NULL
