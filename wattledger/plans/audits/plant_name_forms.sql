-- Each plant spelling with its hash and both normal forms.
-- uses: parsed_plant_rows
SELECT
    nombre,
    sha256(nombre) AS hash_key,
    plant_name,
    translate(upper(replace(nombre, 'ß', 'SS')), 'Ñ' || chr(65533), 'NN') AS upper_first_name,
    count(*) AS row_count,
    count(*) OVER (PARTITION BY plant_name) AS spellings
FROM parsed_plant_rows
WHERE nombre IS NOT NULL
GROUP BY nombre, plant_name
