-- The entity-years whose hydropower figures differ.
-- uses: entity_year_current
SELECT
    entity, year, hydro_consumption, hydro_generation, electricity_from_hydro,
    list_max(figures) - list_min(figures) AS spread,
    100 * spread / greatest(list_max(figures), -list_min(figures)) AS spread_percentage
FROM (
    SELECT *, [hydro_consumption, hydro_generation, electricity_from_hydro] AS figures
    FROM entity_year_current
)
WHERE list_max(figures) <> list_min(figures)
