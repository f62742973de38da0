-- Each production measure minus that of the entity's previous row.
-- uses: silver_fact_energy_production
SELECT
    hash_key,
    year,
    solar_capacity - lag(solar_capacity) OVER w AS increase_solar_capacity,
    electricity_from_wind - lag(electricity_from_wind) OVER w AS increase_electricity_from_wind,
    electricity_from_hydro - lag(electricity_from_hydro) OVER w AS increase_electricity_from_hydro,
    electricity_from_solar - lag(electricity_from_solar) OVER w AS increase_electricity_from_solar,
    other_renewables_including_bioenergy - lag(other_renewables_including_bioenergy) OVER w
        AS increase_other_renewables_including_bioenergy,
    renewables - lag(renewables) OVER w AS increase_renewables
FROM silver_fact_energy_production
WINDOW w AS (
    PARTITION BY hash_key
    ORDER BY year, solar_capacity NULLS FIRST, electricity_from_wind NULLS FIRST,
        electricity_from_hydro NULLS FIRST, electricity_from_solar NULLS FIRST,
        other_renewables_including_bioenergy NULLS FIRST, renewables NULLS FIRST
)
