-- Raw metered rows with tokens in place of names.
SELECT
    sha1(concat_ws('|', resource, nombre)) AS plant_token,
    sha1(concat_ws('|', nombre, fecha, hora)) AS reading_token,
    fecha, hora, valor
FROM plant_real
