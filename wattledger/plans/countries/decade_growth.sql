-- The yearly growth factor of each source over ten years.
-- uses: entity_year_current
WITH amounts AS (
    SELECT
        entity,
        year,
        unnest(['wind', 'hydro', 'solar']) AS energy_source,
        unnest([electricity_from_wind, electricity_from_hydro, electricity_from_solar]) AS twh
    FROM entity_year_current
)
SELECT
    entity, energy_source, later.year, earlier.twh AS start_twh, later.twh AS end_twh,
    pow(later.twh / earlier.twh, 0.1) AS growth_factor
FROM amounts AS later
JOIN amounts AS earlier USING (entity, energy_source)
WHERE earlier.year + 10 = later.year AND earlier.twh > 0 AND later.twh > 0
