-- One row per data line of the yearly files.
-- uses: yearly_cells
SELECT
    folder AS feed,
    max(field) FILTER (column_name = 'entity') AS entity,
    max(as_int) FILTER (column_name = 'year') AS year,
    max(as_double) FILTER (column_name = 'electricity_from_hydro') AS electricity_from_hydro,
    max(as_double) FILTER (column_name = 'geo_biomass_other') AS geo_biomass_other,
    max(as_double) FILTER (column_name = 'solar_generation') AS solar_generation,
    max(as_double) FILTER (column_name = 'wind_generation') AS wind_generation,
    max(as_double) FILTER (column_name = 'hydro_generation') AS hydro_generation,
    max(as_double) FILTER (column_name = 'solar_capacity') AS solar_capacity,
    max(as_double) FILTER (column_name = 'electricity_from_wind') AS electricity_from_wind,
    max(as_double) FILTER (column_name = 'electricity_from_solar') AS electricity_from_solar,
    max(as_double) FILTER (column_name = 'other_renewables_including_bioenergy')
        AS other_renewables_including_bioenergy,
    max(as_double) FILTER (column_name = 'renewables') AS renewables,
    file_path,
    modification_date
FROM yearly_cells
WHERE NOT is_header
GROUP BY folder, file_path, modification_date, line_number
