-- Each consumption measure minus that of the entity's previous row.
-- uses: silver_fact_energy_consumption
SELECT
    hash_key,
    year,
    electricity_from_hydro - lag(electricity_from_hydro) OVER w AS increase_electricity_from_hydro,
    geo_biomass_other - lag(geo_biomass_other) OVER w AS increase_geo_biomass_other,
    solar_generation - lag(solar_generation) OVER w AS increase_solar_generation,
    wind_generation - lag(wind_generation) OVER w AS increase_wind_generation,
    hydro_generation - lag(hydro_generation) OVER w AS increase_hydro_generation
FROM silver_fact_energy_consumption
WINDOW w AS (
    PARTITION BY hash_key
    ORDER BY year, electricity_from_hydro NULLS FIRST, geo_biomass_other NULLS FIRST,
        solar_generation NULLS FIRST, wind_generation NULLS FIRST, hydro_generation NULLS FIRST
)
