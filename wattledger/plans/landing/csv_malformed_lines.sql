-- The data lines that do not fit their header or the types of their columns.
-- uses: csv_cells
WITH lines AS (
    SELECT
        file_path, line_number, raw_line, line_size, header_size,
        bool_or(first_of_name AND field IS NOT NULL AND CASE
            WHEN mark || column_name = ';fecha' THEN as_timestamp IS NULL
            WHEN mark || column_name IN (';hora', ',year') THEN as_int IS NULL
            WHEN mark = ',' AND column_name IN (
                'electricity_from_hydro', 'geo_biomass_other', 'solar_generation',
                'wind_generation', 'hydro_generation', 'solar_capacity', 'electricity_from_wind',
                'electricity_from_solar', 'other_renewables_including_bioenergy', 'renewables'
            ) THEN as_double IS NULL
        END) AS unreadable
    FROM csv_cells
    GROUP BY ALL
)
SELECT
    file_path,
    line_number,
    CASE
        WHEN line_size < header_size THEN 'too_few_fields'
        WHEN line_size > header_size THEN 'too_many_fields'
        ELSE 'bad_type'
    END AS problem,
    raw_line
FROM lines
WHERE line_size <> header_size OR unreadable
