-- Each distinct value text of a plant feed with its number.
-- uses: parsed_plant_rows
SELECT feed, valor, any_value(value) AS value, count(*) AS row_count
FROM parsed_plant_rows
WHERE valor IS NOT NULL
GROUP BY feed, valor
