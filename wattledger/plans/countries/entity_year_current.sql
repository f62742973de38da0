-- The latest release of each feed per entity and year.
-- uses: reduced_yearly_rows, silver_dim_country
WITH finite AS (
    SELECT
        feed, entity, year, modification_date, file_path,
        CASE
            WHEN isfinite(COLUMNS('electricity|generation|other|capacity|renewables'))
                THEN COLUMNS('electricity|generation|other|capacity|renewables')
        END
    FROM reduced_yearly_rows
    SEMI JOIN silver_dim_country USING (entity)
    WHERE year < 2100
),
winners AS (
    SELECT *
    FROM finite
    QUALIFY row_number() OVER (
        PARTITION BY feed, entity, year
        ORDER BY modification_date DESC, file_path DESC,
            geo_biomass_other DESC NULLS LAST, solar_generation DESC NULLS LAST,
            wind_generation DESC NULLS LAST, hydro_generation DESC NULLS LAST,
            solar_capacity DESC NULLS LAST, electricity_from_wind DESC NULLS LAST,
            electricity_from_hydro DESC NULLS LAST, electricity_from_solar DESC NULLS LAST,
            other_renewables_including_bioenergy DESC NULLS LAST, renewables DESC NULLS LAST
    ) = 1
)
SELECT
    entity,
    year,
    max(winners.electricity_from_hydro) FILTER (feed = 'hydropower_consumption')
        AS hydro_consumption,
    max(geo_biomass_other) AS geo_biomass_other,
    max(solar_generation) AS solar_generation,
    max(wind_generation) AS wind_generation,
    max(hydro_generation) AS hydro_generation,
    max(solar_capacity) AS solar_capacity,
    max(electricity_from_wind) AS electricity_from_wind,
    max(winners.electricity_from_hydro) FILTER (feed = 'modern_renewable_prod')
        AS electricity_from_hydro,
    max(electricity_from_solar) AS electricity_from_solar,
    max(other_renewables_including_bioenergy) AS other_renewables_including_bioenergy,
    max(renewables) AS renewables
FROM winners
GROUP BY 1, 2
