-- Every raw plant row with its normalized name, its hour and its number.
-- uses: plant_rows
SELECT
    *,
    upper(replace(translate(nombre, ' Ñ' || chr(65533), '_NN'), 'ß', 'SS')) AS plant_name,
    CASE
        WHEN feed <> 'real' THEN date_trunc('hour', fecha)
        WHEN left(hora::VARCHAR, 2)::INT BETWEEN 0 AND 23
            THEN fecha::DATE + to_hours(left(hora::VARCHAR, 2)::INT)
    END AS value_date,
    CASE
        WHEN regexp_full_match(valor, '[\s\v]*[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?[\s\v]*')
            AND isfinite(try_cast(replace(valor, ',', '.') AS DOUBLE))
            THEN try_cast(replace(valor, ',', '.') AS DOUBLE)
    END AS value
FROM plant_rows
